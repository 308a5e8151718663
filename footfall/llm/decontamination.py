"""Detect and remove evaluation benchmark contamination in training documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    range_mask,
    lookup_hashes,
    build_hash_index,
    window_hashes,
)
from footfall.llm.frames import (
    ROW_BYTES,
    per_text,
    text_bytes,
    temp_column_name,
    with_struct_fields,
)
from footfall.llm.words import WORD_CHAR_TABLE, SPANS_TYPE, Words
from footfall.operators.frames import union_all
from footfall.scratch import materialize

MAX_BENCHMARK_BYTES = 16 << 20

_FINDINGS_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<long>"
_NULL_FINDINGS = f"CAST(NULL AS struct<hits {SPANS_TYPE}, item_ids array<long>>)"
_SEPARATORS_TO_SPACES = bytes(b if WORD_CHAR_TABLE[b] else ord(" ") for b in range(256))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    remove_spans: bool = False,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Flag the words in each document that match the ``text`` of a benchmark item.

    Both inputs are lowercased (A-Z only) and split on non-alphanumeric ASCII characters. Each item
    yields sliding windows of ``window_words`` words, or a single window if it is shorter. Adds
    ``n_words``, ``n_hit`` (the number of words covered by a matching window), ``hits`` (those words
    as half-open spans) and the sorted ``item_ids`` that matched. If ``remove_spans`` is set, the
    hits are removed from ``text``.

    The windows are broadcast as a hash set to avoid shuffling documents, and every hash match is
    verified against the actual words. A benchmark larger than ``max_benchmark_bytes`` is split
    into parts within that size, each of which costs one scan.

    Rows are processed independently. A null text has no words, and an item without words has no
    windows. An item with a null id produces hits but is omitted from ``item_ids``; duplicate ids
    are listed once.
    """
    *earlier_parts, last_part = _split_benchmark(benchmark, max_benchmark_bytes)
    prior_col = temp_column_name()
    if earlier_parts:
        join_key = temp_column_name()
        findings = _findings_by_digest(docs, earlier_parts, window_words).toDF(
            join_key, prior_col
        )
        docs = docs.join(findings, F.md5(text_bytes()) == F.col(join_key), "left").drop(
            join_key
        )
    else:
        docs = docs.withColumn(prior_col, F.expr(_NULL_FINDINGS))
    scan_udf, _ = _make_scanner(last_part, window_words, remove_spans)
    scan_result = scan_udf(text_bytes(), f"{prior_col}.hits", f"{prior_col}.item_ids")
    return with_struct_fields(docs, scan_result).drop(prior_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving the input schema."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _split_benchmark(benchmark: DataFrame, limit: int) -> list[DataFrame]:
    """Hash-partition distinct items into parts that exceed ``limit`` bytes by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    size = F.expr(
        f"sum(length(text) + {ROW_BYTES}) - max(length(text) + {ROW_BYTES}) AS size"
    )
    num_parts = 1
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
        if not items.groupBy(part_id).agg(size).filter(f"size > {limit}").count():
            return [items.filter(part_id == i) for i in range(num_parts)]
        num_parts *= 2


def _findings_by_digest(
    docs: DataFrame, parts: list[DataFrame], window_words: int
) -> DataFrame:
    """Merge the hits and item ids from all parts, keyed by each contaminated text's MD5 digest."""
    texts = docs.select(
        text_bytes().alias("text"), F.expr(_NULL_FINDINGS).alias("before")
    )
    findings = []
    for part in parts:
        scan_udf, broadcast = _make_scanner(part, window_words, remove_spans=False)
        scanned = with_struct_fields(
            texts, scan_udf("text", "before.hits", "before.item_ids")
        )
        matched = scanned.filter("n_hit > 0").selectExpr(
            "md5(text) AS digest", "hits", "item_ids"
        )
        findings.append(materialize(matched.distinct(), "contamination"))
        broadcast.destroy()
    agg_sql = "flatten(collect_list(hits)) AS hits, flatten(collect_list(item_ids)) AS item_ids"
    return (
        union_all(findings)
        .groupBy("digest")
        .agg(*named_columns(before=f"struct({agg_sql})"))
    )


def _make_scanner(items: DataFrame, window_words: int, remove_spans: bool):
    """Return a UDF that merges one part's findings with prior ones, and its broadcast variable."""
    rows = items.collect()
    index = _build_window_index([row.text for row in rows], window_words)
    broadcast = items.sparkSession.sparkContext.broadcast(
        (index, [r.item_id for r in rows])
    )

    def scan(texts: Sequence[bytes], prior_hits: pa.Array, prior_ids: pa.Array):
        window_index, item_ids = broadcast.value
        words = Words(texts, WORD_CHAR_TABLE, lower=True)
        matched_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        match_ranges = []
        for start, end, item_indices in _find_window_matches(words, window_index):
            matched_ids[words.text_of[start]].update(item_ids[i] for i in item_indices)
            match_ranges.append((start, end))
        hit_mask = range_mask(
            len(words), *np.array(match_ranges, np.int64).reshape(-1, 2).T
        )
        hit_mask |= words.within(prior_hits)
        spans = words.spans(hit_mask)
        stats = words.counts, words.sums(hit_mask).astype(np.int64), spans
        id_lists = [sorted(ids - {None}) for ids in matched_ids]
        return (
            (*stats, id_lists, words.without(texts, spans))
            if remove_spans
            else (*stats, id_lists)
        )

    return per_text(scan, _FINDINGS_SCHEMA + ", text string" * remove_spans), broadcast


def _normalise_passage(passage: bytes) -> bytes:
    return b" ".join(passage.lower().translate(_SEPARATORS_TO_SPACES).split())


def _build_window_index(texts: Sequence[bytes], window_words: int) -> dict:
    """Build a hash-sorted index of windows, with each one's item and byte offsets in ``data``."""
    words = Words([_normalise_passage(text) for text in texts])
    widths = np.minimum(words.counts, window_words)[words.text_of]
    hashes = np.zeros(len(words), np.uint64)
    for width in np.unique(widths):
        hashes[widths == width] = window_hashes(words.hashes, width)[widths == width]
    starts = np.flatnonzero(words.remaining >= widths)
    starts = starts[np.argsort(hashes[starts])]
    return {
        "hashes": hashes[starts],
        "directory": build_hash_index(hashes[starts]),
        "widths": np.unique(widths).tolist(),
        "items": words.text_of[starts].astype(np.int32),
        "first_bytes": words.starts[starts].astype(np.int32),
        "end_bytes": words.ends[starts + widths[starts] - 1].astype(np.int32),
        "data": words.data,
    }


def _find_window_matches(words: Words, index: dict):
    """Yield (start word, exclusive end word, item indices) for each verified window match."""
    items_by_passage: dict[bytes, set[int]] = {}
    for width in index["widths"]:
        hashes = window_hashes(words.hashes, width)
        positions = lookup_hashes(index["hashes"], index["directory"], hashes)
        for start in np.flatnonzero(
            (positions >= 0) & (words.remaining >= width)
        ).tolist():
            passage = _normalise_passage(
                words.data[words.starts[start] : words.ends[start + width - 1]]
            )
            if passage not in items_by_passage:
                same_hash = slice(
                    positions[start],
                    np.searchsorted(index["hashes"], hashes[start], "right"),
                )
                entries = zip(
                    *(
                        index[k][same_hash]
                        for k in ("items", "first_bytes", "end_bytes")
                    )
                )
                items_by_passage[passage] = {
                    item for item, lo, hi in entries if index["data"][lo:hi] == passage
                }
            if items_by_passage[passage]:
                yield start, start + width, items_by_passage[passage]
