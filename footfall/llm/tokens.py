"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footfall.llm.arrays import group_offsets, expand_groups, slice_by_weight
from footfall.llm.frames import deduplicate_by_doc_id, text_bytes

# Bytes of text per dictionary-encoded batch, per chunk assembled into token ids, and per scanned
# chunk, respectively.
_MIN_BATCH_BYTES = 1 << 24
_ASSEMBLY_CHUNK_BYTES = 1 << 21
_SCAN_CHUNK_BYTES = 1 << 17

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's full text is encoded with the given ``tokenizers`` file, and ``end_id`` is
    appended. A document longer than ``capacity`` is split so that the first piece holds the
    remainder and all later pieces are full. ``start`` is the piece's token offset in the document,
    and ``ids`` holds little-endian unsigned 32-bit integers. The tokenizer file is read on the
    driver and broadcast to the executors.

    Null or empty text produces only ``end_id``. Rows are deduplicated by id, and each row with a
    null id is treated as a separate document.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _coalesce_batches(batches):
            encoder = encoder or Encoder(tokenizer_json.value)
            for rows, ids, counts in encoder.encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows], ids, counts + 1, capacity
                )

    docs = deduplicate_by_doc_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that runs about ten times faster by encoding each distinct word once.

    The result is exact for byte-level tokenizers, which split text at the same boundaries before
    applying merges. Regular words are encoded with ``tiktoken``, which applies the same merges at a
    fifth of the cost. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _byte_level_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode binary texts, yielding (row slice, flat token ids, tokens per text) per chunk."""
        words, word_bounds = (
            _split_words(texts) if self._merger else (texts, np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        encoded = (self._encode_words if self._merger else self._encode_each)(
            words.dictionary
        )
        for rows in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _ASSEMBLY_CHUNK_BYTES
        ):
            bounds = word_bounds[rows.start : rows.stop + 1]
            ids = encoded.take(words.indices[bounds[0] : bounds[-1]])
            yield rows, ids.values.to_numpy(), np.diff(
                ids.offsets.to_numpy()[bounds - bounds[0]]
            )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        decoded = ([text.decode(errors="replace")] for text in texts.to_pylist())
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in decoded
        )
        return pa.array(
            [encoding.ids for (encoding,) in encoded], pa.large_list(pa.uint32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode regular words in bulk and split by byte length, since they never merge together."""
        data, offsets = _get_buffers(words)
        is_regular = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        # Use the slow path for possible special tokens and characters that may be new to Unicode.
        fallback_pos = np.flatnonzero(
            (data == ord("<")) | (data == ord("[")) | (data >= 0xE0)
        )
        is_regular[np.searchsorted(offsets, fallback_pos, "right") - 1] = False

        data, offsets = _get_buffers(words.filter(is_regular))
        id_chunks = [np.zeros(0, np.uint32)]
        for chunk in slice_by_weight(np.diff(offsets), _SCAN_CHUNK_BYTES):
            joined = data[offsets[chunk.start] : offsets[chunk.stop]].tobytes().decode()
            id_chunks.append(self._merger.encode_to_numpy(joined))
        ids = np.concatenate(id_chunks)
        bounds = np.searchsorted(group_offsets(self._token_bytes[ids]), offsets)
        encoded = [
            pa.LargeListArray.from_arrays(bounds, ids),
            self._encode_each(words.filter(~is_regular)),
        ]
        order = (
            np.where(
                is_regular,
                np.cumsum(is_regular),
                is_regular.sum() + np.cumsum(~is_regular),
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(order)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches until they are large enough for most words to occur several times."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= _MIN_BATCH_BYTES:
            batch, pending = pa.concat_batches(pending), []
            yield batch
    if pending:
        yield pa.concat_batches(pending)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if the tokenizer is unsupported.

    Requires byte-level BPE with ids in merge order and no settings that act across words.
    """
    model = config["model"]
    added_tokens = config["added_tokens"]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not required_settings.items() <= (config["pre_tokenizer"] or {}).items()
        or model["type"] != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or not all(
            re.fullmatch(r"[<\[][^\s,.]*", token["content"]) for token in added_tokens
        )
    ):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    # The tokenizer file stores visible bytes as Latin-1 characters and the rest from U+0100 upwards.
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    code_to_byte = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
    byte_tokens = [
        chr(code) for code in {*range(256), *code_to_byte} - {*escaped_bytes}
    ]
    if (
        not vocab.keys() >= {*byte_tokens}
        or (np.diff([vocab[t] for t in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        t.translate(code_to_byte).encode("latin-1"): vocab[t]
        for t in byte_tokens + merged_tokens
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, returning the words and the index of each text's first word."""
    data, text_starts = _get_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    for start in range(0, len(data), _SCAN_CHUNK_BYTES):
        chunk = data[start : start + _SCAN_CHUNK_BYTES + 1]
        is_delimiter = (chunk == ord(",")) | (chunk == ord(".")) | (chunk == ord("\n"))
        is_letter = _is_letter(chunk)
        chunk_mask = is_boundary[start : start + len(chunk)]
        chunk_mask |= _word_start_mask(chunk)
        chunk_mask[1:] |= is_letter[:-1] & is_delimiter[1:]
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words, np.searchsorted(starts, text_starts)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a character known not to be whitespace."""
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_word_byte = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    # Exclude ASCII punctuation: it may start a special token, which takes no leading space.
    is_word_byte &= (data > 0x7F) | _is_letter(data) | (data - ord("0") < 10)
    is_start = data == ord(" ")
    is_start[:-1] &= is_word_byte[1:]
    is_start[-1:] = False
    return is_start


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _get_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_groups(-(-token_counts // capacity))
    ends = (token_counts[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * group_offsets(lengths)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
