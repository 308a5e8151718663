"""Tests for exact matching of benchmark passages, ignoring case and punctuation."""

import random
import re

import numpy as np
import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from footfall.llm.queries import contamination
from footfall.llm.words import Words
from footfall.operators.frames import create_local_df
from footfall.plain_sql import plain_sql
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
)
from tests.support import assert_same_rows, get_query_plan


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowercase_ascii(text))


def brute_force_decontaminate(text, items):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, split_normalized_words(item_text)) for key, item_text in items
    ):
        width = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    remaining_words = [
        word for i, word in enumerate(words) if i not in matched_positions
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        remaining_words,
    )


@pytest.mark.parametrize("limit", [MAX_BENCHMARK_BYTES, 500])
def test_matches_brute_force_with_and_without_benchmark_splitting(small, limit):
    rng = random.Random(1)
    passage, other_passage, null_id_passage = (generate_text(rng, 30) for _ in range(3))
    items = [
        (10, passage),
        (9, passage[40:]),
        (9, other_passage),
        (9, other_passage),
        (3, "What is 2+2?"),
        (4, "Ünï"),
    ]
    items += [(None, null_id_passage), (5, None), (6, " ?! ")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 20_000)} {passage}, {other_passage}. {generate_text(rng, 5)}",
        passage.replace(" ", ",\n").replace("b", "B"),
        *(" ".join(other_passage.split()[5 : 5 + length]) for length in (9, 10)),
        *(null_id_passage, "So: WHAT is 2 2", "what is 2", "2"),
    ]
    rows = [*enumerate(texts), (None, passage), (1, passage), (1, passage)]
    result_df = find_contamination(
        create_documents_df(small, rows),
        create_benchmark_df(small, items),
        10,
        True,
        limit,
    )
    assert_same_rows(
        [
            (r.doc_id, r.n_words, r.n_hit, r.item_ids, split_normalized_words(r.text))
            for r in result_df.collect()
        ],
        [(doc_id, *brute_force_decontaminate(text, items)) for doc_id, text in rows],
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda words, _: np.zeros_like(words)
    )
    window_index = decontamination._build_window_index([b"red fox"], 10)
    assert list(
        decontamination._find_window_matches(Words([b"a red fox ran"]), window_index)
    ) == [(1, 3, {0})]


def test_drop_contaminated_keeps_clean_rows_without_shuffle(small):
    docs_df = corpus.with_colliding_columns(
        create_documents_df(
            small, [(1, "the Secret, answer"), (2, "clean"), (None, None)]
        )
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(small, [(1, "secret answer")])
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        clean_df
    )
    assert_same_rows(
        [row[:2] for row in clean_df.collect()], [(2, "clean"), (None, None)]
    )
    assert drop_contaminated(docs_df, create_benchmark_df(small, [])).count() == 3


def test_query_matches_reference_sql(spark, generated_corpus):
    expected = corpus.run_duckdb_query(generated_corpus, plain_sql(contamination))
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination(spark, generated_corpus).collect(), expected)
