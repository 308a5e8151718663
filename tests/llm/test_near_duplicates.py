"""Tests comparing sketches, union-find and near-duplicate groups with brute-force results."""

import random
from itertools import pairwise

import numpy as np
import pytest

from footfall.llm import similarity
from footfall.llm.arrays import mix64
from footfall.llm.frames import workspace
from footfall.llm.near_duplicates import (
    BANDING,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from footfall.llm.queries import near_duplicates
from footfall.llm.setsketch import JointLikelihood, merge_sketches, build_sketches
from footfall.llm.union_find import connected_components
from footfall.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    lowercase_ascii,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def hash_range(start: int, stop: int) -> np.ndarray:
    return mix64(np.arange(start, stop, dtype=np.uint64))


def expected_groups(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(lowercase_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    components = corpus.cluster_by_jaccard(shingle_sets)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in texts
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        [
            hash_range(0, 900),
            hash_range(899, 903),
            hash_range(0, 903),
            hash_range(0, 0),
        ],
        200,
    )
    assert np.array_equal(merge_sketches(left, right), union)
    assert np.array_equal(merge_sketches(left, empty), left)


@pytest.mark.parametrize(
    ("size", "other", "shared"), [(9, 9, 8), (900, 900, 800), (500, 100, 50)]
)
def test_band_match_rate_and_estimates_are_consistent_with_jaccard_similarity(
    size, other, shared
):
    starts = range(1, 300 * 10_000, 10_000)
    left_sketches = build_sketches(
        [hash_range(start, start + size) for start in starts], BANDING.size
    )
    right_sketches = build_sketches(
        [
            hash_range(start + size - shared, start + size - shared + other)
            for start in starts
        ],
        BANDING.size,
    )
    exact_jaccard = shared / (size + other - shared)
    band_matches = (
        (left_sketches == right_sketches).reshape(-1, BANDING.rows).all(axis=1)
    )
    assert band_matches.mean() == pytest.approx(exact_jaccard**BANDING.rows, abs=0.015)
    estimates = JointLikelihood(
        left_sketches, right_sketches, np.full(300, size), np.full(300, other)
    ).estimate()
    assert (
        estimates.mean() == pytest.approx(exact_jaccard, abs=0.005)
        and estimates.std() < 0.035
    )
    assert BANDING.miss_chance(0.8) < 1e-6


def test_union_find_across_many_tasks(small):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1500, n) for n in range(1000, 1400)),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = corpus.brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(small) as store:
        result_df = connected_components(
            create_local_df(small, edges, "a long, b long"), store, task_links=150
        )
        assert_same_rows(
            result_df.collect(),
            [pair for pair in expected.items() if pair[0] != pair[1]],
        )


def test_groups_match_brute_force(small, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_BYTES", 40_000)
    rng = random.Random(2)
    template = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 120)]
    long_text = generate_text(rng, 40_000)
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    threshold_case_words = generate_text(rng, 13).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[template] * 100,
        # Variants near the similarity threshold, so no single pivot can resolve their LSH buckets.
        *(replace_random_words(rng, template, rng.randint(1, 5)) for _ in range(200)),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            "ONE",
            "two words",
            "Two\nWords",
            "two words more",
        ),
        *(
            " ".join(threshold_case_words),
            " ".join(threshold_case_words[:11]),
            " ".join(threshold_case_words[3:]),
        ),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicate_groups(
        create_documents_df(small, texts.items()), shingle_words=4
    )
    assert_same_rows(result_df.collect(), expected_groups(texts, 4))


def test_keeps_one_row_per_group_and_preserves_columns(small):
    text = generate_text(random.Random(3), 80)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, None),
        (4, "a"),
        (4, "b"),
    ]
    actual = drop_near_duplicates(
        corpus.with_colliding_columns(create_documents_df(small, rows))
    ).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert_same_rows(
        [row[:2] for row in actual],
        [(5, text), (None, text), (8, None), (9, None), (4, "b")],
    )


def test_query_matches_brute_force_on_generated_corpus(spark, generated_corpus):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_table_rows(generated_corpus, "documents")
    }
    assert_same_rows(
        near_duplicates(spark, generated_corpus).collect(), expected_groups(texts, 4)
    )
