"""Tests that quality statistics are exact and learned rules are compact and generalize."""

import random
import re
from collections import Counter

import numpy as np

from footfall.llm.decision_list import learn_rules
from footfall.llm.quality_rules import (
    apply_quality_rules,
    drop_rejected,
    learn_quality_rules,
)
from footfall.llm.queries import quality_verdicts, read_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(small):
    rng = random.Random(1)
    five_gram = generate_text(rng, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx\r\nx",
        "<b>#1 & 5% *|$</b>",
    ]
    texts += [f"{five_gram} {generate_text(rng, gap)} {five_gram}" for gap in (39, 40)]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(10)]
    texts += [generate_text(rng, 30_000) + f"\n{five_gram}" * 3]
    rows = [*enumerate(texts), (None, five_gram), (3, "one")]
    actual = apply_quality_rules(
        corpus.with_colliding_columns(create_documents_df(small, rows)), []
    ).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert all(row.kept != row.base_failed for row in actual)
    expected = [(doc_id, *reference_base_statistics(text)) for doc_id, text in rows]
    assert_same_rows([[row[name] for name in BASE_COLUMNS] for row in actual], expected)


def test_rejects_by_first_matching_rule(small):
    rng = random.Random(2)
    docs_df = create_documents_df(
        small, [(n, generate_text(rng, n)) for n in (3, 15, 30, 50)]
    )
    rules = ["n_words > 40", "n_words > 20 AND digit_share <= 0.1"]
    rejected_by = dict(
        apply_quality_rules(docs_df, rules).select("doc_id", "rejected_by").collect()
    )
    assert rejected_by == {3: "n_words < 10", 15: None, 30: rules[1], 50: rules[0]}
    (retained_row,) = drop_rejected(
        docs_df.selectExpr("*", "'mine' AS kept"), rules
    ).collect()
    assert (retained_row.doc_id, retained_row.kept) == (15, "mine")


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(3)
    features = dict(zip("abcd", rng.random((4, 6000)).round(2)))
    is_low_quality = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.9
    )
    rules = learn_rules(features, is_low_quality ^ (rng.random(6000) < 0.03))
    parsed = [re.findall(r"(\w) (\S+) ([\d.]+)", rule) for rule in rules]
    rounded = {
        frozenset(
            (name, op, round(float(threshold), 1)) for name, op, threshold in rule
        )
        for rule in parsed
    }
    assert rounded == {
        frozenset({("a", ">", 0.7), ("b", "<=", 0.4)}),
        frozenset({("c", ">", 0.9)}),
    }


def test_learns_no_rules_from_single_class_or_constant_features():
    assert learn_rules({"a": np.arange(9.0)}, np.ones(9, bool)) == []
    assert learn_rules({"a": np.ones(30)}, np.arange(30) % 2 == 0) == []


def test_rules_generalize_to_held_out_documents(spark, generated_corpus):
    docs_df, labels_df = (
        read_table(spark, generated_corpus, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    accuracy_df = held_out_df.where("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert 1 <= len(rules) <= 4 and accuracy_df.first()[0] >= 0.98


def test_query_matches_reference_without_python_udfs_or_shuffles(
    spark, generated_corpus
):
    verdicts_df = quality_verdicts(spark, generated_corpus)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(verdicts_df))
    rows = corpus.read_table_rows(generated_corpus, "documents")
    expected = [
        (row["doc_id"], *reference_base_statistics(row["text"])) for row in rows
    ]
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS).collect(), expected)
