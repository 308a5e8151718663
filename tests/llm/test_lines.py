"""Tests that line deduplication matches a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.lines import (
    BANDING,
    drop_duplicate_lines,
    find_duplicate_lines,
    minhash,
    remove_duplicate_lines,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(line: str) -> set[str]:
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


@pytest.mark.parametrize("words", [3, 10, 60])
def test_band_match_rate_is_consistent_with_jaccard_similarity(words):
    rng = random.Random(words)
    lines = [generate_text(rng, words) for _ in range(500)]
    truncated_lines = [line[: len(line) - (len(line) - 6) // 6] for line in lines]
    signatures, truncated_signatures = (
        minhash(pa.array(batch, pa.binary()), 7, BANDING.size)
        for batch in (lines, truncated_lines)
    )
    similarities = np.array(
        [len(shingles(b)) / len(shingles(a)) for a, b in zip(lines, truncated_lines)]
    )
    band_matches = (
        (signatures == truncated_signatures)
        .reshape(len(lines), BANDING.bands, BANDING.rows)
        .all(axis=2)
    )
    assert band_matches.mean() == pytest.approx(
        np.mean(similarities**BANDING.rows), abs=0.03
    )
    assert similarities.min() >= 0.8 and band_matches.any(axis=1).all()


def test_keeps_the_earliest_line_of_each_component(small):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 30)
    edit_chain = [generate_text(rng, 40)]
    for _ in range(10):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    line_pool = [
        *edit_chain,
        *[boilerplate] * 150,
        *[""] * 9,
        " ",
        " ",
        "ok",
        "ok",
        "OK",
        "字",
        "字\r",
    ]
    line_pool += [
        replace_random_words(rng, boilerplate, rng.randint(1, 4)) for _ in range(150)
    ]
    line_pool += [generate_text(rng, rng.randint(1, 30)) for _ in range(150)]
    rng.shuffle(line_pool)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(line_pool[i : i + 6]) for i in range(0, len(line_pool), 6)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    lines = {
        (doc_id, line_index): line
        for doc_id, text in texts.items()
        for line_index, line in enumerate((text or "").split("\n"))
    }
    components = corpus.cluster_by_jaccard(
        {
            line_key: shingles(line)
            for line_key, line in lines.items()
            if split_words(line)
        }
    )
    expected = []
    for doc_id, text in texts.items():
        line_keys = [line_key for line_key in lines if line_key[0] == doc_id]
        retained_lines = [
            lines[line_key]
            for line_key in line_keys
            if components.get(line_key, line_key) == line_key
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(line_keys) - len(retained_lines),
            )
        )
    assert_same_rows(
        remove_duplicate_lines(create_documents_df(small, texts.items())).collect(),
        expected,
    )


def test_each_duplicate_references_the_retained_line(small):
    line = "Subscribe to our newsletter for all the offers of the week"
    docs_df = create_documents_df(
        small, [(2, f"{line}!\nother\n{line}"), (1, f"first\n{line}.")]
    )
    assert collect_sorted_rows(find_duplicate_lines(docs_df)) == [
        (2, 0, 1, 1),
        (2, 2, 1, 1),
    ]


def test_preserves_order_of_min_and_max_int64_ids(small):
    line = "Subscribe to our newsletter for all the offers"
    min_id = -(2**63)
    max_id = 2**63 - 1
    rows = [(max_id, f"{line}!\nok\nok"), (min_id, f"first\n{line}."), (-1, "first")]
    assert_same_rows(
        find_duplicate_lines(create_documents_df(small, rows)).collect(),
        [(max_id, 0, min_id, 1), (max_id, 2, max_id, 1), (-1, 0, min_id, 0)],
    )


def test_hash_collision_does_not_merge_distinct_lines(small, monkeypatch):
    colliding_fingerprint = "bigint(length(line)) AS node", "xxhash64(line) AS tag"
    monkeypatch.setattr("footfall.llm.lines._FINGERPRINT", colliding_fingerprint)
    docs_df = create_documents_df(small, [(1, "one\ntwo"), (2, "six\ntwo\none")])
    assert collect_sorted_rows(find_duplicate_lines(docs_df)) == [
        (2, 1, 1, 1),
        (2, 2, 1, 0),
    ]


def test_handles_edge_case_rows_and_preserves_other_columns(small):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\na"),
        (2, "b\n\nc\nc"),
        (3, None),
        (4, "a\n \nb"),
        (5, ""),
    ]
    actual = drop_duplicate_lines(
        corpus.with_colliding_columns(create_documents_df(small, rows))
    ).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert_same_rows(
        [row[:2] for row in actual],
        [(1, "a\nb"), (None, "a\na"), (2, "\nc"), (3, None), (5, "")],
    )
