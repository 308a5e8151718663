"""Tests that the toxicity classifier learns from positive-unlabelled data and generalizes."""

import random
import zlib

import pytest

from footfall.llm.queries import read_table, toxicity_scores
from footfall.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, get_shared_data_path

# Synthetic insults used only in these tests.
INSULTS = ["grobnik", "Zarf!", "snerd", "BLATHERKNOT"]


def generate_toxicity_samples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        (doc_id, text if doc_id % 5 else " ".join([text, *rng.sample(INSULTS, 2)]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(small):
    """Train a model with only a third of the toxic documents labelled positive."""
    docs_df = create_documents_df(
        small,
        [*generate_toxicity_samples(1, 900), (None, "snerd"), (1, None), (1, None)],
    )
    positives_df = docs_df.filter("doc_id % 15 = 0")
    return train_toxicity(
        corpus.with_colliding_columns(docs_df),
        positives_df.union(positives_df),
        prior=0.2,
    )


def test_classifies_unseen_documents(small, model):
    scored = score_toxicity(
        create_documents_df(small, generate_toxicity_samples(2, 300)), model
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored) >= 294


@pytest.mark.parametrize("max_positives", [2, 100])
def test_vocabulary_uses_all_documents_regardless_of_sample_size(
    small, model, max_positives
):
    rows = generate_toxicity_samples(1, 900)
    docs_df = create_documents_df(small, rows + rows[:100])
    sampled_model = train_toxicity(
        docs_df,
        docs_df.filter("doc_id % 15 = 0"),
        0.2,
        max_positives=max_positives,
        max_unlabelled=5,
    )
    assert sampled_model.terms.tolist() == model.terms.tolist()
    assert len(sampled_model.weights) == len(model.terms) >= len(INSULTS)


def test_edge_case_rows_get_low_scores(small, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    scored = score_toxicity(
        corpus.with_colliding_columns(create_documents_df(small, rows)), model
    ).collect()
    corpus.assert_colliding_columns_preserved(scored)
    assert len(scored) == len(rows) and all(0 < row.score < 0.5 for row in scored)


def test_scores_equal_prior_without_positive_labels(small):
    docs_df = create_documents_df(small, generate_toxicity_samples(3, 10))
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, docs_df.limit(0), prior=0.1)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.1] * 10)


def test_query_precision_and_recall_on_held_out_documents(spark):
    corpus_path = get_shared_data_path("sf0.1")
    held_out_df = (
        toxicity_scores(spark, corpus_path)
        .filter("held_out")
        .join(read_table(spark, corpus_path, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.88 * actual_positives
    )


def test_held_out_labels_do_not_leak_into_scores(small, tmp_path_factory):
    rows = generate_toxicity_samples(4, 200)

    def compute_scores(flip: bool):
        labels = [
            (n, 1, int((n % 5 == 0) != (flip and zlib.crc32(b"%d" % n) % 5 == 0)))
            for n, _ in rows
        ]
        corpus_path = corpus.write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return toxicity_scores(small, corpus_path).collect()

    assert_same_rows(compute_scores(flip=False), compute_scores(flip=True))
