"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

Each count is quantised to a level based on its rounded logarithm, and its key is inserted once for
every level up to that one. A lookup probes successive levels until the first miss. False positives
can only overestimate a count, and each extra level requires another false positive.

A filter holds one or more count tables, all partitioned into segments by the same key ranges. Each
segment is sized for its own entries, so the task that counts them can build it immediately.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import mix64
from footfall.scratch import materialize

BASE = 2.0
MAX_LEVEL = 64
# Each entry sets five bits of one 64-bit word. At 16 bits per entry, about one probe in 200 is a
# false positive.
BITS_PER_ENTRY = 16
BITS_PER_KEY = 5
SEGMENT_ENTRIES = 1_000_000
# Small enough that the words probed for a batch stay in the CPU cache between levels.
_KEY_BATCH_SIZE = 8_192
# Empty segments are not stored and are read as this many all-zero words.
_EMPTY_WORDS = MAX_LEVEL + 1

SEGMENT_SCHEMA = "table long, segment long, words long, bits binary"


class InMemoryFilter(NamedTuple):
    """An in-memory filter: a word array plus the offset and length of each table's segments."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class CountFilter(NamedTuple):
    """A stored filter with ``bits`` per ``segment``. Keys must be uniformly distributed hashes."""

    segments: DataFrame
    segment_count: int
    table_count: int = 1

    @property
    def size(self) -> int:
        """Total size of the filter in bytes."""
        return 8 * (self.segments.agg(F.sum("words")).first()[0] or 0)

    def collect(self) -> InMemoryFilter:
        """Collect the whole filter to the driver for use with ``read_counts``."""
        shape = (self.table_count, self.segment_count)
        offset = _EMPTY_WORDS
        words = np.zeros(offset + self.size // 8, np.uint64)
        starts = np.zeros(shape, np.int64)
        lengths = np.full(shape, _EMPTY_WORDS)
        for table, segment, length, bits in self.segments.toLocalIterator(
            prefetchPartitions=True
        ):
            words[offset : offset + length] = np.frombuffer(bits, np.uint64)
            starts[table, segment], lengths[table, segment] = offset, length
            offset += length
        return InMemoryFilter(words, starts, lengths)


def quantised_count_sql(count: str) -> str:
    """Return SQL that quantises a count (at least 1) the same way the filter does."""
    return f"pow({BASE}, {_level_sql(count)} - 1)"


def counts_to_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to levels. Each count must be at least 1."""
    return 1 + (np.log(counts) / math.log(BASE) + 0.5).astype(np.uint8)


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert levels back to quantised counts."""
    return np.append(0, BASE ** np.arange(MAX_LEVEL)).take(levels)


def assign_segments(keys: np.ndarray, segment_count: int) -> np.ndarray:
    """Return the segment of each key. Segments are range-partitioned in key order."""
    return ((keys >> 32) * np.uint64(segment_count) >> 32).view(np.int64)


def make_segment_builder(
    segment_count: int, table: int = 0
) -> Callable[..., dict[str, list]]:
    """Return a function that builds a segment's row from all of its keys and their levels."""
    bits_per_entry = BITS_PER_ENTRY

    def build_segment_row(keys: np.ndarray, levels: np.ndarray) -> dict[str, list]:
        segment = int(assign_segments(keys[:1], segment_count)[0])
        keys = keys[levels > 0]
        levels = levels[levels > 0]
        word_count = (
            math.ceil((int(levels.sum()) or 1) * bits_per_entry / 64) + MAX_LEVEL
        )
        probes = _Probes(keys, segment_count, word_count)
        words = np.zeros(word_count, np.uint64)
        for level in range(1, MAX_LEVEL + 1):
            np.bitwise_or.at(words, probes.words, probes.masks)
            if not probes.advance(levels[probes.keys] > level):
                break
        row = {
            "table": table,
            "segment": segment,
            "words": word_count,
            "bits": words.tobytes(),
        }
        return {name: [value] for name, value in row.items()}

    return build_segment_row


def build_filter(counts: DataFrame, segment_count: int | None = None) -> CountFilter:
    """Size and build a filter on the executors from materialized ``key`` and ``count`` rows."""
    levels_df = counts.selectExpr("key", f"{_level_sql('count')} AS level")
    if segment_count is None:
        segment_count = math.ceil(
            (levels_df.agg(F.sum("level")).first()[0] or 1) / SEGMENT_ENTRIES
        )
    build_segment_row = make_segment_builder(segment_count)

    def build_segment(entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        return pa.table(build_segment_row(keys, entries["level"].to_numpy()))

    entries_df = levels_df.selectExpr("*", _segment_sql(segment_count))
    segments_df = entries_df.groupBy("segment").applyInArrow(
        build_segment, SEGMENT_SCHEMA
    )
    return CountFilter(materialize(segments_df, "count-filter"), segment_count)


def read_counts(bits: InMemoryFilter, keys: np.ndarray, table: int = 0) -> np.ndarray:
    """Look up each key's quantised count (0 if not found) using repeated membership probes."""
    starts = bits.starts[table]
    lengths = bits.lengths[table]
    levels = np.empty(len(keys), np.uint8)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch_keys = keys[start : start + _KEY_BATCH_SIZE]
        segments = assign_segments(batch_keys, len(starts))
        probes = _Probes(batch_keys, len(starts), lengths.take(segments))
        probes.words += starts.take(segments)
        levels[start : start + len(batch_keys)] = probes.levels_in(bits.words)
    return levels_to_counts(levels)


def read_levels(
    segment: bytes | None, segment_count: int, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level (0 if not found) in a stored segment. All keys must belong to it."""
    words = np.frombuffer(segment or bytes(8 * _EMPTY_WORDS), np.uint64)
    levels = np.empty(len(keys), np.uint8)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch_slice = slice(start, start + _KEY_BATCH_SIZE)
        levels[batch_slice] = _Probes(
            keys[batch_slice], segment_count, len(words)
        ).levels_in(words)
    return levels


def _segment_sql(segment_count: int) -> str:
    return f"shiftright(shiftrightunsigned(key, 32) * {segment_count}, 32) AS segment"


def _level_sql(count: str) -> str:
    return f"(1 + int(log({BASE}, {count}) + 0.5))"


class _Probes:
    """Probe state for a batch of keys: each key's word index and bit mask at the current level.

    Word indices follow key order, so sorted keys access memory nearly sequentially. Each successive
    level uses the next word and rotates the mask by a per-key step, so a count needs only one hash
    regardless of its magnitude.
    """

    def __init__(
        self, keys: np.ndarray, segment_count: int, segment_words: int | np.ndarray
    ):
        hashes = mix64(keys)
        self.keys = np.arange(len(keys))
        slot_count = np.uint64(segment_words - MAX_LEVEL)
        base_slots = (keys * np.uint64(segment_count) >> 32) * slot_count >> 32
        # Add a jitter of up to 511 words to separate keys that differ only in their low bits.
        self.words = ((base_slots + (hashes >> 55)) % slot_count).view(np.int64)
        self.masks = np.zeros(len(keys), np.uint64)
        for bit in range(BITS_PER_KEY):
            self.masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
        self._steps = hashes >> 6 * BITS_PER_KEY & 63 | 1

    def advance(self, is_active: np.ndarray) -> bool:
        """Advance active keys to the next level, drop the rest, and return whether any remain."""
        active_indices = np.flatnonzero(is_active)
        self.keys, self.words = (
            self.keys.take(active_indices),
            self.words.take(active_indices) + 1,
        )
        masks, self._steps = self.masks.take(active_indices), self._steps.take(
            active_indices
        )
        self.masks = masks << self._steps | masks >> 64 - self._steps
        return len(active_indices) > 0

    def levels_in(self, bits: np.ndarray) -> np.ndarray:
        """Probe each key until its first miss and return the last level that matched."""
        levels = np.zeros(len(self.keys), np.uint8)
        for level in range(1, MAX_LEVEL + 1):
            if not self.advance(
                bits.take(self.words, mode="clip") & self.masks == self.masks
            ):
                break
            levels[self.keys] = level
        return levels
