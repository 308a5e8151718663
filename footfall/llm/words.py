"""Vectorized word splitting and hashing for batches of texts, with no Python object per word."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    range_mask,
    expand_groups,
    mix64,
    find_runs,
)

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start int, end int>>"


def build_word_byte_table(separators: bytes) -> bytes:
    """Build a translation table that maps word bytes to 1 and separators to 0."""
    return bytes(byte not in separators for byte in range(256))


ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
NON_WHITESPACE_TABLE = build_word_byte_table(ASCII_WHITESPACE)
WORD_CHAR_TABLE = build_word_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

# Spans are hashed in 8-byte blocks, so a buffer needs 8 bytes of padding after the last span.
PADDING = b" " * 8


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. Spans must be non-empty and the buffer padded."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = (span_ends - block_starts).astype(np.uint64)
        return mix64(
            mix64(blocks[block_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    span_idx, block_idx = expand_groups(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    span_idx = long_spans[span_idx]
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(starts[span_idx] + 8 * (block_idx + 1), ends[span_idx]),
    )
    return hashes


class Words:
    """The words of a batch of UTF-8 texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and contains
    the words from ``bounds[t]`` up to ``bounds[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        data = b" ".join([b"", *texts, PADDING])
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(table), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.offsets = 1 + group_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text_of, values, len(self.counts))

    def spans(self, mask: np.ndarray) -> list[list[Span]]:
        """Return each text's maximal runs of True in ``mask``, as half-open, text-relative ranges."""
        starts, lengths = find_runs(mask, self.text_of)
        starts, lengths = starts[mask[starts]], lengths[mask[starts]]
        text_idx = self.text_of[starts]
        local_starts = starts - self.bounds[text_idx]
        spans = [[] for _ in self.counts]
        for i, start, length in zip(
            text_idx.tolist(), local_starts.tolist(), lengths.tolist()
        ):
            spans[i].append((start, start + length))
        return spans

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words covered by any span.

        ``spans`` has one entry per text: a list of possibly overlapping spans, or null.
        """
        word_offsets = self.bounds[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            field.to_numpy() + word_offsets for field in spans.flatten().flatten()
        )
        return range_mask(len(self), starts, ends)

    def without(
        self, texts: Sequence[bytes], spans: Sequence[Sequence[Span]]
    ) -> list[str]:
        """Remove sorted, disjoint word spans from each text, preserving the surrounding text."""
        cleaned_texts = []
        for text, text_spans, first_word, offset in zip(
            texts, spans, self.bounds, self.offsets
        ):
            removed_ranges = [
                (
                    self.starts[first_word + a] - offset,
                    self.ends[first_word + b - 1] - offset,
                )
                for a, b in text_spans
            ]
            range_pairs = pairwise([(0, 0), *removed_ranges, (len(text), len(text))])
            cleaned = b"".join(
                text[before[1] : after[0]] for before, after in range_pairs
            )
            cleaned_texts.append(cleaned.decode(errors="replace"))
        return cleaned_texts
