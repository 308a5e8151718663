"""Corpus-wide deduplication of exact and near-duplicate lines, such as menus and notices."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    group_offsets,
    distinct,
    expand_groups,
    mix64,
    slice_by_weight,
    window_hashes,
)
from footfall.llm.frames import (
    Store,
    join_findings,
    deduplicate_by_doc_id,
    iter_text_chunks,
    workspace,
)
from footfall.llm.similarity import (
    Banding,
    Similarity,
    find_shared_buckets,
    find_similar_components,
)
from footfall.llm.words import ASCII_WHITESPACE
from footfall.operators.skew import salted_join
from footfall.scratch import materialize

# Recall is 99.9% at a similarity of exactly 0.8, and close to 100% at 0.85 and above.
BANDING = Banding(bands=20, rows=5)

# The two multipliers of MurmurHash3's 32-bit finaliser.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_CHUNK_BYTES = 1 << 17

# Node ids are 64-bit hashes and can collide in a large corpus. The tag tells such lines apart.
_FINGERPRINT = "xxhash64(line) AS node", "xxhash64(1, line) AS tag"
# Pack doc_id and line_no into one value so Spark can take the minimum without sorting the rows.
_MAX_LINES = 1 << 31
_LINE_POSITION_SQL = f"CAST(doc_id AS decimal(19, 0)) * {_MAX_LINES} + line_no"


def find_duplicate_lines(
    docs: DataFrame,
    shingle_chars: int = 7,
    threshold: float = 0.8,
    banding: Banding = BANDING,
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``kept_doc_id`` and ``kept_line_no`` per duplicate line.

    Texts are split on line feeds, and line numbers start at 0. Each line is represented by its set
    of shingles of ``shingle_chars`` characters; a shorter line is a single shingle. Lines with a
    Jaccard similarity of at least ``threshold`` are linked, even within a document, and the
    earliest line of each connected component is kept. MinHash LSH generates candidate pairs, which
    are verified against the full shingle sets.

    Blank lines and lines from rows with a null id are never duplicates. A null text has no lines,
    and rows that share an id are treated as one document.
    """
    return _find_duplicates(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        shingle_chars,
        threshold,
        banding,
    )


def remove_duplicate_lines(
    docs: DataFrame,
    shingle_chars: int = 7,
    threshold: float = 0.8,
    banding: Banding = BANDING,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` and add ``n_lines_removed``.

    Null texts and texts without duplicates are unchanged. A text that loses all lines is empty.
    """
    docs = deduplicate_by_doc_id(docs)
    duplicates = _find_duplicates(docs, shingle_chars, threshold, banding)
    removed_lines = duplicates.groupBy("doc_id").agg(
        *named_columns(lines="sort_array(collect_list(line_no))")
    )
    docs, removed_col = join_findings(docs, removed_lines)
    # Slicing between the removed lines takes linear time; looking each line up would not.
    cleaned_text_sql = f"""transform(array(split(text, '\\n')), every_line -> array_join(flatten(zip_with(
        array_prepend({removed_col}.lines, -1), array_append({removed_col}.lines, size(every_line)),
        (before, after) -> slice(every_line, before + 2, after - before - 1))), '\\n'))[0]"""
    updated_columns = {
        "text": F.expr(f"if({removed_col} IS NULL, text, {cleaned_text_sql})"),
        "n_lines_removed": F.expr(
            f"bigint(coalesce(array_size({removed_col}.lines), 0))"
        ),
    }
    return docs.withColumns(updated_columns).drop(removed_col)


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Apply ``remove_duplicate_lines``, adding no columns and dropping documents it leaves blank."""
    cleaned = remove_duplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    retained = cleaned.filter(r"n_lines_removed = 0 OR text RLIKE r'\S'")
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def character_shingles(lines: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each line's distinct character shingles."""
    shingle_sets = []
    for chunk in slice_by_weight(
        [len(line) + width for line in lines], _CHUNK_BYTES // 4
    ):
        code_points, starts, counts = _to_code_points(lines[chunk], width)
        hashes = window_hashes(code_points, width)
        ends = starts + counts
        shingle_sets += [
            distinct(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    return shingle_sets


def minhash(lines: pa.Array, width: int, num_bins: int) -> np.ndarray:
    """Compute a one-permutation MinHash signature of ``num_bins`` values for each binary line.

    Each shingle is hashed once and assigned to one bin, so a signature costs little more than
    reading the line. Densification fills each empty bin from the first non-empty one in a per-bin
    random order (Shrivastava, 2017), which keeps the collision probability of two lines equal to
    their similarity.
    """
    bins = np.concatenate(
        [
            _bin_minima(chunk, width, num_bins)
            for _, chunk in iter_text_chunks(lines, _CHUNK_BYTES)
        ]
    )
    signatures = bins.copy()
    empty_indices = np.flatnonzero(bins == _EMPTY_BIN)
    bin_ids = empty_indices % num_bins
    random_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
    probe_order = random_keys.reshape(num_bins, num_bins).argsort(axis=0)
    for offsets in probe_order - np.arange(num_bins):
        signatures[empty_indices] = fill_values = bins[empty_indices + offsets[bin_ids]]
        still_empty = np.flatnonzero(fill_values == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bin_ids = bin_ids[still_empty]
    return signatures.reshape(len(lines), num_bins)


def _find_duplicates(
    docs: DataFrame, width: int, threshold: float, banding: Banding
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch):
        nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        yield nodes, minhash(batch["text"].take(first_indices), width, banding.size)

    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    lines = (
        docs.selectExpr("doc_id", "posexplode(split(text, '\\n')) AS (line_no, line)")
        .filter(F.ltrim("line", F.lit(ASCII_WHITESPACE.decode())) != "")
        .selectExpr("doc_id", "line_no", "binary(line) AS text", *_FINGERPRINT)
    )
    similarity = Similarity(partial(character_shingles, width=width), threshold)
    with workspace(docs.sparkSession) as store:
        occurrences = store(lines.drop("text"))
        buckets = store(
            find_shared_buckets(
                lines.select("node", "text"),
                compute_signatures,
                banding,
                occurrences.count(),
            )
        )
        variants = store(_find_line_variants(occurrences, buckets))
        texts = store(_candidate_texts(variants, docs))
        components = find_similar_components(
            buckets, texts.drop("earliest"), similarity, store
        )
        leaders = _find_component_leaders(texts.drop("text"), components, store)
        return materialize(
            _select_later_duplicates(occurrences, variants, leaders), "duplicate-lines"
        )


def _find_line_variants(occurrences: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return distinct lines that repeat or share an LSH bucket, with their ``earliest`` position."""
    aggregates = named_columns(earliest=f"min({_LINE_POSITION_SQL})", copies="count(*)")
    variants = occurrences.groupBy("node", "tag").agg(*aggregates)
    candidates = (
        buckets.select("node").distinct().selectExpr("node", "true AS is_candidate")
    )
    return variants.join(candidates, "node", "left").filter(
        "copies > 1 OR is_candidate"
    )


def _candidate_texts(variants: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each candidate ``node``, reading only its ``earliest`` occurrence."""
    first_occurrences = (
        variants.filter("is_candidate")
        .groupBy("node")
        .agg(*named_columns(earliest="min(earliest)"))
    )
    candidates_by_doc = (
        first_occurrences.selectExpr("*", *_unpack_position("earliest"))
        .groupBy("doc_id")
        .agg(*named_columns(wanted="collect_list(struct(node, earliest, line_no))"))
    )
    return docs.join(candidates_by_doc, "doc_id").selectExpr(
        """inline(transform(array(split(text, '\\n')), every_line -> transform(wanted, line ->
            struct(line.node, line.earliest, binary(every_line[line.line_no]) AS text)))[0])"""
    )


def _find_component_leaders(
    candidates: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Map each candidate's ``earliest`` position to its component's minimum, the ``leader``.

    Candidates that are their own leader are omitted.
    """
    members = candidates.join(components, "node", "left")
    members = store(
        members.selectExpr("earliest", "coalesce(component, node) AS component")
    )
    leaders = members.groupBy("component").agg(*named_columns(leader="min(earliest)"))
    return (
        salted_join(members, leaders, "component")
        .filter("leader < earliest")
        .drop("component")
    )


def _select_later_duplicates(
    occurrences: DataFrame, variants: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Return all but each component's earliest line. A leaderless variant keeps its first copy."""
    kept_lines = (
        variants.join(leaders, "earliest", "left")
        .filter("copies > 1 OR leader IS NOT NULL")
        .selectExpr(
            "node",
            "tag AS own_tag",
            *_unpack_position("coalesce(leader, earliest)", "kept_"),
        )
    )
    return (
        salted_join(occurrences, kept_lines, "node", "inner")
        .filter("tag = own_tag AND (doc_id != kept_doc_id OR line_no != kept_line_no)")
        .select("doc_id", "line_no", "kept_doc_id", "kept_line_no")
    )


def _unpack_position(position_sql: str, prefix: str = "") -> tuple[str, str]:
    """Build SQL that extracts ``doc_id`` and ``line_no`` from a ``_LINE_POSITION_SQL`` value."""
    line_no = f"pmod({position_sql}, {_MAX_LINES})"
    doc_id = f"({position_sql} - {line_no}) DIV {_MAX_LINES}"
    return f"{doc_id} AS {prefix}doc_id", f"int({line_no}) AS {prefix}line_no"


def _to_code_points(
    lines: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return newline-padded code points, with each line's start offset and shingle count."""
    padded = (b"\n" * width).join([*lines, b""]).decode(errors="surrogateescape")
    code_points = np.frombuffer(
        padded.encode("utf-32-le", errors="surrogatepass"), np.uint32
    )
    ends = np.flatnonzero(code_points == ord("\n"))[::width]
    starts = np.concatenate([[0], ends[:-1] + width])
    return code_points, starts, np.maximum(ends - starts - width + 1, 1)


def _bin_minima(lines: Sequence[bytes], width: int, num_bins: int) -> np.ndarray:
    """Return the minimum shingle hash per line and bin. Hashes are 32-bit for CPU vectorisation."""
    hashes, starts, counts = _to_code_points(lines, width)
    hashes, span = _mix32(hashes.copy()), 1
    while span < width:
        step = min(span, width - span)
        hashes = _mix32(hashes[:-step] * _MULTIPLIERS[1] + hashes[step:])
        span = span + step

    lengths = np.diff(starts, append=len(hashes))
    bins = np.repeat(group_offsets([num_bins] * len(lines))[:-1], lengths)
    bins += (hashes & 0xFFFF) * num_bins >> 16
    hashes >>= 1
    line_indices, padding_offsets = expand_groups(lengths - counts)
    hashes[(starts + counts)[line_indices] + padding_offsets] = _EMPTY_BIN
    minima = np.full(len(lines) * num_bins, _EMPTY_BIN)
    np.minimum.at(minima, bins, hashes)
    return minima


def _mix32(values: np.ndarray) -> np.ndarray:
    values *= _MULTIPLIERS[0]
    values ^= values >> 15
    return values
