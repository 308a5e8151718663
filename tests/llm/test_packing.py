"""Tests that encoding matches the reference tokenizer and packing is lossless and compact."""

import bisect
import json
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.packing import assemble_sequences, pack_best_fit
from footfall.llm.queries import TOKENIZER_FILE
from footfall.llm.tokens import Encoder, tokenize_into_pieces
from footfall.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import settings as spark_settings

FRAGMENTS = [
    *"ab Z1 ,.\n\t\r'!é字😀  　\u0085́\x1c",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[{}, {"normalizer": {"type": "Lowercase"}}])
def encoders(request, tokenizer_file):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_file).read_text("utf-8")) | request.param
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_best_fit_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    ((_, token_ids, token_counts),) = encoder.encode(
        pa.array(["skipped", *texts], pa.binary())[1:]
    )
    actual = [
        part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        (
            np.random.default_rng(1).lognormal(6.4, 1, 3000).astype(int) % 1024 + 1
        ).tolist(),
        [600] * 50 + [5] * 6000 + [512] * 7 + [1024],
    ],
    ids=["mixed", "ties"],
)
def test_sequence_count_is_close_to_sequential_best_fit(small, lengths):
    pieces_df = corpus.with_colliding_columns(
        create_local_df(small, zip(lengths), "length long")
    )
    with spark_settings(
        small, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rows = pack_best_fit(pieces_df, 1024).collect()
    corpus.assert_colliding_columns_preserved(rows)
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_gapless_sequences(rows, 1024) <= 1.005 * reference_best_fit_count(
        lengths, 1024
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(small, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(create_local_df(small, [(3,), (length,)], "length long"), 10)


def test_packed_sequences_round_trip_document_tokens(small, tokenizer_file):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 30_000),
    ]
    texts = dict(enumerate(texts)) | {None: "no id"}
    docs_df = corpus.with_colliding_columns(
        create_documents_df(small, [*texts.items(), (3, texts[3])])
    )
    packed_df = pack_best_fit(
        tokenize_into_pieces(docs_df, tokenizer_file, end_id=2, capacity=64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    assert count_gapless_sequences(rows, 64) == len(sequences)

    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 2] for doc_id, text in texts.items()
    }
