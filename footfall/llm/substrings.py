"""Remove repeated substrings by seed-and-extend matching on winnowed anchors.

For each window of ``min_words`` words, winnowing selects the n-gram with the lowest hash as the
anchor. Identical windows select identical anchors, so joining on the anchors (a sixth of all
positions) produces a seed for every repeat. A seed pairs an anchor with its earliest occurrence
only, which keeps the join linear no matter how often a passage occurs. Each seed is then extended
word by word in both directions against an excerpt of the earlier document.

Extension can miss a repeat when the earliest occurrence has different surrounding words but later
occurrences match each other. Those seeds are expanded to full windows and matched in a second join.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    range_mask,
    expand_groups,
    first_occurrence_indices,
    hash_rows,
    find_runs,
    window_hashes,
)
from footfall.llm.frames import (
    Store,
    join_findings,
    deduplicate_by_doc_id,
    per_text,
    text_bytes,
    iter_text_chunks,
    with_struct_fields,
    workspace,
)
from footfall.llm.words import SPANS_TYPE, Words
from footfall.operators.skew import salted_join
from footfall.scratch import materialize


def remove_repeated_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every sequence of ``min_words`` or more words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the same
    document, always in the original input. Words are split on ASCII whitespace and must match
    exactly. Repeats are removed from ``text``, leaving the surrounding text intact. Adds the columns
    ``n_words``, ``n_removed`` and ``repeats`` (maximal removed spans, as half-open word ranges).

    Null text becomes an empty string. Rows are deduplicated by id. Rows with a null id are excluded
    from matching, both as repeats and as earlier occurrences.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", text_bytes().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "text")
    extend_udf = per_text(
        partial(_extend_seeds, min_words=min_words),
        f"matches {SPANS_TYPE}, unsettled array<struct<start int, passage long, anchor long>>",
    )
    with workspace(docs.sparkSession) as store:
        schema = "anchor long, doc_id long, first_byte int, end_byte int"
        anchors = store(
            texts.mapInArrow(partial(_anchor_rows, min_words=min_words), schema)
        )
        excerpts = store(
            _extract_source_excerpts(store(_find_seeds(anchors, store)), texts)
        )
        joined = texts.join(excerpts, "doc_id", "left")
        extended = store(
            with_struct_fields(joined, extend_udf("text", "excerpts")).drop(
                "text", "excerpts"
            )
        )
        matches = extended.selectExpr("doc_id", "inline(matches)")
        matches = matches.union(_find_repeated_windows(extended, min_words, store))
        spans = matches.groupBy("doc_id").agg(
            *named_columns(spans="collect_list(struct(start, end))")
        )
        docs, findings_col = join_findings(docs, materialize(spans, "repeats"))
    remove_udf = per_text(
        _remove_spans,
        f"text string, n_words long, n_removed long, repeats {SPANS_TYPE}",
    )
    return with_struct_fields(
        docs, remove_udf(text_bytes(), f"{findings_col}.spans")
    ).drop(findings_col)


class Anchors:
    """The anchors selected by winnowing, ordered by position.

    Anchor ``i`` starts at word ``at[i]`` and has the hash ``hashes[i]``. It was selected by
    ``windows[i]`` consecutive windows, the first of which starts at word ``first_window[i]``.
    """

    def __init__(self, words: Words, min_words: int):
        ngram_size = (min_words + 1) // 2
        hashes = window_hashes(words.hashes, ngram_size)
        # Pack the position into the low 32 bits, so the leftmost n-gram wins ties and its index can
        # be recovered from the minimum.
        keys = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
        min_keys = keys.copy()
        for shift in range(1, min_words - ngram_size + 1):
            np.minimum(min_keys[:-shift], keys[shift:], out=min_keys[:-shift])
        window_starts = np.flatnonzero(words.remaining >= min_words)
        positions = (min_keys[window_starts] & 0xFFFFFFFF).view(np.int64)
        run_starts, self.windows = find_runs(positions)
        self.at = positions[run_starts]
        self.first_window = window_starts[run_starts]
        self.hashes = hashes[self.at]

    def first_in(self, groups: np.ndarray) -> np.ndarray:
        """Return the word index of each anchor's first occurrence within its group."""
        return self.at[
            first_occurrence_indices(
                self.hashes + GOLDEN_GAMMA * groups.astype(np.uint64)
            )
        ]


def _anchor_rows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's first occurrence per document, with the byte range of its windows."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = Words(texts)
            anchors = Anchors(words, min_words)
            is_first = anchors.first_in(words.text_of[anchors.at]) == anchors.at
            first_words = anchors.first_window[is_first]
            last_words = first_words + anchors.windows[is_first] + min_words - 2
            text_idx = words.text_of[first_words]
            columns = {
                "anchor": anchors.hashes[is_first].view(np.int64),
                "doc_id": batch["doc_id"][rows].to_numpy()[text_idx],
                "first_byte": (
                    words.starts[first_words] - words.offsets[text_idx]
                ).astype(np.int32),
                "end_byte": (words.ends[last_words] - words.offsets[text_idx]).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(columns)


def _find_seeds(anchors: DataFrame, store: Store) -> DataFrame:
    """Return the source byte ranges around shared anchors, per document and earlier source."""
    earliest = anchors.groupBy("anchor").agg(
        *named_columns(
            source_id="min(doc_id)",
            first_byte="min_by(first_byte, doc_id)",
            end_byte="min_by(end_byte, doc_id)",
            holders="count(*)",
        )
    )
    earliest = store(earliest.filter("holders > 1").drop("holders"))
    seeds = salted_join(anchors.select("anchor", "doc_id"), earliest, "anchor", "inner")
    bound_aggs = named_columns(
        opens="sort_array(collect_list(first_byte))",
        shuts="sort_array(collect_list(end_byte))",
    )
    byte_ranges = (
        seeds.filter("doc_id != source_id")
        .groupBy("doc_id", "source_id")
        .agg(*bound_aggs)
    )
    # Merge the overlapping ranges of neighbouring seeds.
    return byte_ranges.selectExpr(
        "doc_id",
        "source_id",
        "filter(opens, (byte, i) -> coalesce(byte > get(shuts, i - 1), true)) AS opens",
        "filter(shuts, (byte, i) -> coalesce(byte < get(opens, i + 1), true)) AS shuts",
    )


def _extract_source_excerpts(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the source excerpts around each document's seeds, in corpus order."""
    source_excerpts = salted_join(
        seeds, texts.toDF("source_id", "text"), "source_id", "inner"
    ).selectExpr(
        "doc_id",
        "source_id",
        "zip_with(opens, shuts, (open, shut) -> substring(text, open + 1, shut - open)) AS parts",
    )
    sorted_excerpts = (
        "flatten(sort_array(collect_list(struct(source_id, parts))).parts)"
    )
    return source_excerpts.groupBy("doc_id").agg(
        *named_columns(excerpts=sorted_excerpts)
    )


def _extend_seeds(texts: Sequence[bytes], excerpts: pa.Array, min_words: int):
    """Extend each text's seeds and return its matched spans and unresolved windows."""
    groups = [
        [*(sources or ()), text] for text, sources in zip(texts, excerpts.to_pylist())
    ]
    words = Words([part for group in groups for part in group])
    group_sizes = [len(group) for group in groups]
    target_texts = group_offsets(group_sizes)[1:] - 1

    anchors = Anchors(words, min_words)
    text_idx = words.text_of[anchors.at]
    group_idx = expand_groups(group_sizes)[0][text_idx]
    earliest = anchors.first_in(group_idx)
    seeds = np.flatnonzero(
        (text_idx == target_texts[group_idx]) & (earliest != anchors.at)
    )
    target_pos = anchors.at[seeds]
    source_pos = earliest[seeds]
    starts = target_pos - _match_lengths(
        words, target_pos, source_pos, range(-1, -min_words, -1)
    )
    ends = target_pos + _match_lengths(words, target_pos, source_pos, range(min_words))
    is_repeat = ends - starts >= min_words
    # Each seed extends past the next one, so together they span the maximal repeat.
    spans = words.spans(range_mask(len(words), starts[is_repeat], ends[is_repeat]))

    seed_idx, window_offsets = expand_groups(anchors.windows[seeds])
    windows = anchors.first_window[seeds[seed_idx]] + window_offsets
    is_unresolved = ~range_mask(
        len(words), starts[is_repeat], ends[is_repeat] - min_words + 1
    )[windows]
    windows = windows[is_unresolved]
    seed_idx = seeds[seed_idx[is_unresolved]]
    fields = {
        "start": (windows - words.bounds[text_idx[seed_idx]]).astype(np.int32),
        "passage": hash_rows(
            words.hashes[windows[:, None] + np.arange(min_words)]
        ).view(np.int64),
        "anchor": anchors.hashes[seed_idx].view(np.int64),
    }
    unresolved = pa.ListArray.from_arrays(
        group_offsets(np.bincount(group_idx[seed_idx], minlength=len(groups))),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
    return [spans[i] for i in target_texts], unresolved


def _match_lengths(
    words: Words, target_pos: np.ndarray, source_pos: np.ndarray, steps: range
) -> np.ndarray:
    """Count consecutive matching words from each position pair, stopping at text boundaries."""
    # Append a sentinel that belongs to no text. Indexing one past either end of the array hits it.
    hashes = np.append(words.hashes, GOLDEN_GAMMA)
    text_idx = np.append(words.text_of, -1)
    lengths = np.zeros(len(target_pos), np.int64)
    active = np.arange(len(target_pos))
    for step in steps:
        a, b = target_pos[active], source_pos[active]
        in_bounds = (text_idx[a + step] == text_idx[a]) & (
            text_idx[b + step] == text_idx[b]
        )
        active = active[in_bounds & (hashes[a + step] == hashes[b + step])]
        lengths[active] += 1
    return lengths


def _find_repeated_windows(
    extended: DataFrame, min_words: int, store: Store
) -> DataFrame:
    """Return unresolved windows that duplicate an earlier one, which is always unresolved too."""
    windows = extended.selectExpr("doc_id", "inline(unsettled)")
    earliest = windows.groupBy("passage", "anchor").agg(
        *named_columns(earliest="min(struct(doc_id, start))", copies="count(*)")
    )
    earliest = store(
        earliest.filter("copies > 1").withColumnRenamed("anchor", "its_anchor")
    )
    return (
        salted_join(windows, earliest, "passage", "inner")
        .filter("anchor = its_anchor AND struct(doc_id, start) != earliest")
        .selectExpr("doc_id", "start", f"start + {min_words} AS end")
    )


def _remove_spans(texts: Sequence[bytes], found: pa.Array):
    words = Words(texts)
    is_removed = words.within(found)
    spans = words.spans(is_removed)
    return (
        words.without(texts, spans),
        words.counts,
        words.sums(is_removed).astype(np.int64),
        spans,
    )
