"""Tests that seed-and-extend substring deduplication matches a brute-force reference."""

import random

import pytest

from footfall.llm.queries import repeated_passages
from footfall.llm.substrings import remove_repeated_substrings
from footfall.plain_sql import plain_sql
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def reference_retained_words(texts: dict, width: int) -> dict:
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(ngram)
        retained[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return retained


def generate_overlapping_texts() -> list:
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    phrase = generate_text(rng, 14)
    long_text = generate_text(rng, 30_000)
    contexts = [
        f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}" for _ in range(5)
    ]
    return [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[100_000:] + " " + long_text[:50_000],
        passage.replace(" ", " \t\n"),
        passage.upper(),
        "echo " * 100,
        "tick tock " * 40 + passage + " tick tock" * 40,
        *[passage] * 80,
        *(replace_random_words(rng, passage, 2) for _ in range(20)),
        *(" ".join(passage.split()[:length]) for length in (19, 20, 21)),
        # The first occurrence of the phrase lacks the context that later occurrences share.
        *(
            f"{generate_text(rng, 15)} {context} {generate_text(rng, 15)}"
            for context in contexts * 2
        ),
        *(" ".join(rng.choices("ab", weights=(6, 1), k=150)) for _ in range(20)),
    ]


@pytest.mark.parametrize("width", [20, 3])
def test_matches_brute_force_reference(small, width):
    texts = generate_overlapping_texts()
    texts = dict(
        zip(random.Random(2).sample(range(-(2**61), 2**61), len(texts)), texts)
    )
    rows = remove_repeated_substrings(
        create_documents_df(small, texts.items()), width
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == reference_retained_words(texts, width)
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.repeats)


def test_handles_edge_cases_and_preserves_extra_columns(small):
    passage = generate_text(random.Random(3), 25)
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, f"Dear  all:\n{passage}\nBye"),
        (3, None),
    ]
    actual = remove_repeated_substrings(
        corpus.with_colliding_columns(create_documents_df(small, rows))
    ).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.text, row.repeats) for row in actual],
        [
            (1, passage, []),
            (None, passage, []),
            (2, "Dear  all:\n\nBye", [(2, 27)]),
            (3, "", []),
        ],
    )


def test_query_matches_reference_sql(spark, generated_corpus):
    expected = corpus.run_duckdb_query(generated_corpus, plain_sql(repeated_passages))
    assert_same_rows(repeated_passages(spark, generated_corpus).collect(), expected)
