"""Tests for importance resampling: exact sample size, target similarity and weighted sampling."""

import math
import random

import numpy as np
import pytest

from footfall.llm.importance import fit_log_ratios, kth_largest, resample
from footfall.llm.queries import read_table
from footfall.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def test_kth_largest_is_exact_with_ties(small):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) for _ in range(6000)] + [0.25] * 3000
    df = create_local_df(small, zip(values), "x double")
    descending = [math.inf, *sorted(values, reverse=True)]
    for rank in (0, 1, 1234, 4000, 9000):
        assert kth_largest(df, rank, len(values)) == descending[rank]


def test_samples_documents_in_proportion_to_weight(small):
    docs_df = create_documents_df(
        small, [(n, "word" if n % 2 else "") for n in range(40_000)]
    )
    sampled_rows = (
        resample(docs_df, np.full(16, math.log(3)), share=0.025)
        .filter("kept")
        .collect()
    )
    assert len(sampled_rows) == 1000
    assert sum(row.doc_id % 2 for row in sampled_rows) == pytest.approx(750, abs=45)


def test_handles_edge_case_rows_and_empty_target(small):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    docs_df = corpus.with_colliding_columns(create_documents_df(small, rows))
    actual = resample(
        docs_df, fit_log_ratios(docs_df.limit(0), docs_df), share=0.5
    ).collect()
    assert [row.log_weight for row in actual] == pytest.approx(
        [0] * len(rows), abs=1e-9
    )
    assert len({row.kept for row in actual if row.doc_id == 9}) == 1
    assert sum(row.kept for row in actual) in (5, 6)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, generated_corpus
):
    docs_df, labels_df = (
        read_table(spark, generated_corpus, name) for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    fraction = labels_df.selectExpr("avg(quality)").first()[0]
    held_out_df = resample(docs_df, fit_log_ratios(target_df, docs_df), fraction).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_quality = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_quality[1] >= 0.95 and keep_rate_by_quality[0] <= 0.15
