"""Building and probing a distributed Bloom filter of all n-grams in a corpus.

Most n-grams occur once, so there are nearly as many keys as tokens. Keys are therefore shuffled as
packed arrays rather than rows, and in waves, each of which frees its shuffle files before the next.
The task that builds a segment can immediately probe it for all keys it received, so a corpus used
for both training and scoring has its n-grams shuffled only once.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm import bloom
from footfall.llm.arrays import distinct, factorise, find_runs, sum_by_hash
from footfall.llm.blobs import (
    encode_groups,
    decode_groups,
    pack_numbers,
    unpack_numbers,
)
from footfall.llm.frames import workspace
from footfall.llm.ngrams import Tokens, ngram_keys
from footfall.llm.shards import SHARD_RECORDS, SHARDS_PER_TASK, combine_and_reduce
from footfall.operators.frames import union_all
from footfall.scratch import materialize

DISCOUNT = 0.75

# Statistics stored per n-gram: its count, and its two context sums (the mass retained and the mass
# removed by discounting). Each sum is stored under the n-gram's key with one bit flipped.
COUNT, KEPT, GIVEN_UP = 0, 1, 2

# Each wave rescans the blocks, so their number is capped and a small corpus uses only one.
WAVE_TOKENS = 1 << 24
MAX_WAVES = 3

_ROUTING_SCHEMA = "block long, length long, segment long"
_COUNT_TYPES = {"contexts": np.uint64, "last_words": np.uint32, "counts": np.uint32}
# Context key, total count of the n-grams that extend it, and number of distinct such n-grams.
_SUM_TYPES = np.uint64, np.uint64, np.uint32
_SUMS_PER_ROW = 16_384

# Returns one of the three statistics for the sorted keys of n-grams of a given length.
FilterReader = Callable[[np.ndarray, int, int], np.ndarray]


class _Wave(NamedTuple):
    """The segments handled in one shuffle pass: every ``step``-th one, starting at ``first``."""

    first: int
    step: int
    segment_count: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        in_wave = np.arange(self.segment_count) % self.step == self.first
        return in_wave.take(bloom.assign_segments(keys, self.segment_count))

    def all_waves(self) -> list["_Wave"]:
        return [self._replace(first=first) for first in range(self.step)]


class NgramFilterResult(NamedTuple):
    """The count filter, each word's ``key`` and exact ``count``, and any per-block probe results."""

    counts: bloom.CountFilter
    word_counts: DataFrame
    answers: DataFrame | None


def build_ngram_filter(
    blocks: DataFrame, order: int, expected_tokens: int, should_probe: bool
) -> NgramFilterResult:
    """Build a filter of counts and context sums for all n-grams of 1 to ``order`` words.

    Each stored ``block`` has packed ``tokens`` and a ``learned`` flag per text marking the training
    texts. With ``should_probe``, the filter is also probed for all texts, training or not.

    Context sums are stored as multiples of the mass retained or discounted for a single occurrence.
    Every context has at least that much, so the first level is implicit and ``read_context_sums``
    restores it.
    """
    # Segments match the shards of ``combine_and_reduce``, so each task has all its segments' keys.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_count = max(
        SHARDS_PER_TASK * num_partitions, expected_tokens // SHARD_RECORDS
    )
    waves = _plan_waves(expected_tokens, segment_count)
    tables, probe_results, sums = [], [], None
    # Process the longest n-grams first, because an n-gram's probe result includes its context sums.
    for length in range(order, 0, -1):
        with workspace(blocks.sparkSession) as store:
            # Unigrams repeat so often within a block that a single wave is enough.
            count_waves = waves if length > 1 else [_Wave(0, 1, segment_count)]
            ngram_counts = union_all(
                [
                    store(_count_ngrams(blocks, length, w, sums, should_probe))
                    for w in count_waves
                ]
            )
            if length > 1:
                parts = (
                    _build_sum_segments(ngram_counts, length - 1, wave)
                    for wave in waves
                )
                sums = union_all([materialize(part, "sum-filter") for part in parts])
                tables.append(sums)
            else:
                word_counts = materialize(
                    _extract_word_counts(ngram_counts), "word-counts"
                )
            segments = ngram_counts.where("words > 0").select(
                "table", "segment", "words", "bits"
            )
            tables.append(materialize(segments, "count-filter"))
            if should_probe:
                probe_results.append(
                    materialize(
                        _group_levels_by_block(ngram_counts, length, order), "levels"
                    )
                )
    counts = bloom.CountFilter(
        union_all(tables), segment_count, _table_index(order, COUNT) + 1
    )
    return NgramFilterResult(
        counts, word_counts, union_all(probe_results) if should_probe else None
    )


def read_context_sums(
    read: FilterReader, contexts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count mass retained and the mass removed by discounting for each seen context."""
    retained, discounted = (
        np.maximum(bloom.BASE * read(contexts, length, statistic), 1)
        for statistic in (KEPT, GIVEN_UP)
    )
    return (1 - DISCOUNT) * retained, DISCOUNT * discounted


def make_in_memory_reader(bits: bloom.InMemoryFilter) -> FilterReader:
    """Create a reader backed by an in-memory filter."""

    def read(keys: np.ndarray, length: int, statistic: int) -> np.ndarray:
        return bloom.read_counts(
            bits, keys ^ np.uint64(statistic), _table_index(length, statistic)
        )

    return read


def make_probe_reader(probe_results: pa.Table) -> FilterReader:
    """Create a reader over one block's ``probe`` results.

    Each call must pass all of the block's distinct keys of the given length.
    """
    levels_by_length = {}
    for length in pc.unique(probe_results["length"]).to_pylist():
        rows = probe_results.filter(pc.equal(probe_results["length"], length))
        parts = rows["levels"].take(pc.sort_indices(rows["segment"])).to_pylist()
        levels_by_length[length] = np.frombuffer(b"".join(parts), np.uint8)

    def read(keys: np.ndarray, length: int, statistic: int) -> np.ndarray:
        return bloom.levels_to_counts(
            levels_by_length[length].reshape(len(keys), -1)[:, statistic]
        )

    return read


def make_precomputed_reader(probe_results: pa.Table) -> FilterReader:
    """Create a reader over one block's probe results from ``build_ngram_filter``.

    Each call returns values for all of the block's distinct keys of the given length.
    """
    levels_by_length = dict(
        zip(probe_results["length"].to_pylist(), probe_results["levels"].to_pylist())
    )

    def read(_: np.ndarray, length: int, statistic: int) -> np.ndarray:
        return bloom.levels_to_counts(
            unpack_numbers(levels_by_length[length][statistic])
        )

    return read


def probe(
    counts: bloom.CountFilter,
    blocks: DataFrame,
    tokenize: Callable[[bytes], Iterator[Tokens]],
    order: int,
    expected_tokens: int,
) -> DataFrame:
    """Look up the distinct n-grams of each stored ``block`` of ``rows`` in their filter segments.

    Returns one row per block, length and segment, with the ``levels`` in key order.
    """
    segment_count = counts.segment_count
    lengths = range(1, order + 1)
    num_salts = math.ceil((expected_tokens + 1) / segment_count / bloom.SEGMENT_ENTRIES)

    def probe_segment(requests: pa.Table, segment_rows: pa.Table) -> pa.Table:
        routing = requests.select(["block", "length", "segment"])
        if not len(requests):
            return routing.append_column("levels", pa.array([], pa.binary()))
        length = requests["length"][0].as_py()
        key_blobs = requests["keys"].to_pylist()
        keys = np.frombuffer(b"".join(key_blobs), np.uint64)
        # Deduplicate unigrams: most are requested by many blocks and have many levels to probe.
        keys, inverse = factorise(keys) if length == 1 else (keys, slice(None))
        bits = dict(
            zip(segment_rows["table"].to_pylist(), segment_rows["bits"].to_pylist())
        )
        levels = [
            bloom.read_levels(
                bits.get(_table_index(length, statistic)),
                segment_count,
                keys ^ statistic,
            )
            for statistic in _statistics_for_length(length, order)
        ]
        ends = np.cumsum([len(blob) // 8 for blob in key_blobs])
        level_blobs = [
            part.tobytes()
            for part in np.split(np.stack(levels, axis=1)[inverse], ends[:-1])
        ]
        return routing.append_column("levels", pa.array(level_blobs, pa.binary()))

    def probe_wave(wave: _Wave) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                wave_keys = [
                    [
                        keys.compress(wave.holds(keys))
                        for keys in map(tokens.keys, lengths)
                    ]
                    for tokens in tokenize(row["rows"])
                ]
                for length, parts in zip(lengths, zip(*wave_keys)):
                    keys = distinct(np.concatenate(parts))
                    if len(keys):
                        yield _build_segment_requests(
                            row["block"], length, keys, segment_count, {"keys": keys}
                        )

        requests = blocks.select("block", "rows").mapInArrow(
            build_requests, f"{_ROUTING_SCHEMA}, keys binary"
        )
        requests = requests.selectExpr(
            "*", f"pmod(xxhash64(block), {num_salts}) AS lane"
        )
        segment_replicas = counts.segments.where(
            f"segment % {wave.step} = {wave.first}"
        ).selectExpr(
            "*",
            "`table` DIV 2 + 1 AS length",
            f"explode(sequence(0L, {num_salts - 1})) AS lane",
        )
        group_cols = "length", "segment", "lane"
        cogrouped = requests.groupBy(*group_cols).cogroup(
            segment_replicas.groupBy(*group_cols)
        )
        return cogrouped.applyInArrow(
            probe_segment, f"{_ROUTING_SCHEMA}, levels binary"
        )

    with workspace(blocks.sparkSession):
        waves = _plan_waves(expected_tokens, segment_count)
        return union_all([materialize(probe_wave(wave), "levels") for wave in waves])


def wave_count(expected_tokens: int) -> int:
    """Return the number of shuffle waves for a corpus of this size."""
    return min(MAX_WAVES, 1 + expected_tokens // WAVE_TOKENS)


def _table_index(length: int, statistic: int) -> int:
    return 2 * (length - 1) + (statistic != COUNT)


def _statistics_for_length(length: int, order: int) -> tuple[int, ...]:
    return (COUNT, KEPT, GIVEN_UP) if length < order else (COUNT,)


def _plan_waves(expected_tokens: int, segment_count: int) -> list[_Wave]:
    num_waves = wave_count(expected_tokens)
    return [_Wave(first, num_waves, segment_count) for first in range(num_waves)]


def _build_segment_requests(
    block: int,
    length: int,
    keys: np.ndarray,
    segment_count: int,
    values: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Group the sorted keys by segment and return one row of packed values per group."""
    segments = bloom.assign_segments(keys, segment_count)
    starts, sizes = find_runs(segments)
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "length": np.full(len(starts), length),
            "segment": segments[starts],
            **{name: encode_groups(column, sizes) for name, column in values.items()},
        }
    )


def _sum_by_context(contexts: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct contexts and the per-context sums of each value array."""
    return sum_by_hash(contexts, *values)[1:]


def _count_block_ngrams(
    blocks: DataFrame, length: int, wave: _Wave, should_probe: bool
) -> DataFrame:
    """Count a wave's n-grams within each block. N-grams that are only probed get a count of zero."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = Tokens.unpacked(row["tokens"])
            is_training = np.repeat(np.frombuffer(row["learned"], bool), tokens.counts)
            parts = tokens.parts(length)
            keys = ngram_keys(*parts)
            should_emit = (tokens.place >= length - 1) & (is_training | should_probe)
            indices = np.flatnonzero(should_emit & wave.holds(keys))
            if len(indices):
                first_indices, keys, counts = sum_by_hash(
                    keys.take(indices), is_training.take(indices)
                )
                columns = (
                    *(part.take(indices.take(first_indices)) for part in parts),
                    counts,
                )
                values = {
                    name: column.astype(_COUNT_TYPES[name])
                    for name, column in zip(_COUNT_TYPES, columns)
                }
                yield _build_segment_requests(
                    row["block"], length, keys, wave.segment_count, values
                )

    schema = ", ".join([_ROUTING_SCHEMA, *(f"{name} binary" for name in _COUNT_TYPES)])
    return blocks.select("block", "tokens", "learned").mapInArrow(emit_counts, schema)


def _count_ngrams(
    blocks: DataFrame,
    length: int,
    wave: _Wave,
    sums: DataFrame | None,
    should_probe: bool,
) -> DataFrame:
    """Count a wave's n-grams exactly. ``sums`` holds their context-sum segments, if any.

    The output has three kinds of rows: count filter segments, partial ``sums`` for the n-grams'
    contexts, and the probed ``levels`` for each block. For unigrams, the ``sums`` column holds the
    word counts.
    """
    build_segments = bloom.make_segment_builder(
        wave.segment_count, _table_index(length, COUNT)
    )
    extra_fields = (
        "wave long, sums array<binary>, block long, length long, levels binary"
    )
    schema = StructType.fromDDL(f"{bloom.SEGMENT_SCHEMA}, {extra_fields}")
    arrow_schema = to_arrow_schema(schema)

    def build_filter_rows(
        keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> list[dict]:
        levels, partial_sums = bloom.counts_to_levels(counts), [keys, counts]
        if length > 1:
            partial_sums = _sum_by_context(
                contexts, bloom.levels_to_counts(levels), np.ones(len(keys), np.int64)
            )
        segment = {
            name: column[0] for name, column in build_segments(keys, levels).items()
        }
        return [
            segment,
            *(
                row
                for target_wave in wave.all_waves()
                for row in _pack_sums(partial_sums, target_wave)
            ),
        ]

    def process_segment(requests: pa.Table, segment_sums: pa.Table | None) -> pa.Table:
        contexts, last_words, counts = (
            decode_groups(requests[name], dtype) for name, dtype in _COUNT_TYPES.items()
        )
        keys, inverse = factorise(ngram_keys(contexts, last_words))
        totals = np.bincount(inverse, counts).astype(np.int64)
        key_contexts = np.empty_like(keys)
        key_contexts[inverse] = contexts
        seen = np.flatnonzero(totals)
        rows = (
            build_filter_rows(
                keys.take(seen), key_contexts.take(seen), totals.take(seen)
            )
            if len(seen)
            else []
        )
        filter_table = pa.Table.from_pylist(rows, arrow_schema)
        if not should_probe:
            return filter_table
        bits = {COUNT: rows[0]["bits"] if rows else None}
        if segment_sums is not None:
            bits[KEPT] = bits[GIVEN_UP] = (
                segment_sums["bits"][0].as_py() if len(segment_sums) else None
            )
        levels = [
            bloom.read_levels(bitset, wave.segment_count, keys ^ statistic)
            for statistic, bitset in bits.items()
        ]
        sizes = pc.binary_length(requests["contexts"]).to_numpy() // contexts.itemsize
        level_blobs = encode_groups(
            np.stack(levels, axis=1).take(inverse, axis=0), sizes
        )
        probe_results = requests.select(["block", "length", "segment"]).append_column(
            "levels", level_blobs
        )
        return pa.concat_tables(
            [filter_table, probe_results], promote_options="default"
        )

    by_segment = _count_block_ngrams(blocks, length, wave, should_probe).groupBy(
        "segment"
    )
    if sums is None:
        return by_segment.applyInArrow(
            lambda requests: process_segment(requests, None), schema
        )
    wave_sums = sums.where(f"segment % {wave.step} = {wave.first}").select(
        "segment", "bits"
    )
    return by_segment.cogroup(wave_sums.groupBy("segment")).applyInArrow(
        process_segment, schema
    )


def _group_levels_by_block(
    ngram_counts: DataFrame, length: int, order: int
) -> DataFrame:
    """Return one row per block with the packed ``levels`` of each statistic, in key order."""

    def merge_levels(probe_results: pa.Table) -> pa.Table:
        levels = decode_groups(probe_results.sort_by("segment")["levels"], np.uint8)
        packed = [
            pack_numbers(column)
            for column in levels.reshape(
                -1, len(_statistics_for_length(length, order))
            ).T
        ]
        return pa.table(
            {
                "block": probe_results["block"][:1],
                "length": [length],
                "levels": [packed],
            }
        )

    probe_results = ngram_counts.where("block IS NOT NULL").select(
        "block", "segment", "levels"
    )
    schema = "block long, length long, levels array<binary>"
    return probe_results.groupBy("block").applyInArrow(merge_levels, schema)


def _pack_sums(sums: list[np.ndarray], wave: _Wave) -> Iterator[dict]:
    """Pack a wave's sums into rows, delta-encoding the sorted keys."""
    indices = np.flatnonzero(wave.holds(sums[0]))
    for start in range(0, len(indices), _SUMS_PER_ROW):
        keys, *values = (
            column.take(indices[start : start + _SUMS_PER_ROW]) for column in sums
        )
        columns = np.diff(keys, prepend=np.uint64(0)), *values
        yield {"wave": wave.first, "sums": [pack_numbers(column) for column in columns]}


def _unpack_sums(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    for row in batch["sums"].to_pylist():
        deltas, *values = map(unpack_numbers, row)
        yield [np.cumsum(deltas, dtype=np.uint64), *values]


def _extract_word_counts(ngram_counts: DataFrame) -> DataFrame:
    def unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in (part for batch in batches for part in _unpack_sums(batch)):
            yield pa.record_batch(
                {"key": keys.view(np.int64), "count": counts.astype(np.int64)}
            )

    return (
        ngram_counts.where("wave IS NOT NULL")
        .select("sums")
        .mapInArrow(unpack_counts, "key long, count long")
    )


def _build_sum_segments(ngram_counts: DataFrame, length: int, wave: _Wave) -> DataFrame:
    """Build a wave's context-sum segments. Retained mass uses the filter's quantised counts."""
    build_segments = bloom.make_segment_builder(
        wave.segment_count, _table_index(length, KEPT)
    )

    def combine(*columns: np.ndarray):
        combined = _sum_by_context(*columns)
        return combined[0], combined

    def reduce(*columns: np.ndarray):
        contexts, totals, num_successors = _sum_by_context(*columns)
        retained = (totals - DISCOUNT * num_successors) / (1 - DISCOUNT)
        keys = np.concatenate([contexts ^ KEPT, contexts ^ GIVEN_UP])
        return build_segments(
            keys, bloom.counts_to_levels(np.concatenate([retained, num_successors])) - 1
        )

    return combine_and_reduce(
        ngram_counts.where(f"wave = {wave.first}").select("sums"),
        _unpack_sums,
        combine,
        reduce,
        types=_SUM_TYPES,
        schema=bloom.SEGMENT_SCHEMA,
        expected_records=wave.segment_count * SHARD_RECORDS,
    )
