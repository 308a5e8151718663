"""Tests comparing Bloom filter counts and language model scores with exact reference values."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import blobs, bloom, language_model, ngram_filter, ngrams
from footfall.llm.arrays import mix64
from footfall.llm.language_model import (
    score_texts,
    score_with_baseline,
    train_language_model,
)
from footfall.llm.ngrams import Tokens, score_by_word_counts
from footfall.llm.queries import language_scores
from footfall.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    lowercase_ascii,
    split_words,
)
from tests.support import assert_same_rows


def tokens_of(text):
    return (*split_words(lowercase_ascii(text)), " end ")


def quantise_count(count):
    return count and bloom.BASE ** math.floor(math.log(count, bloom.BASE) + 0.5)


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def reference_trigram_scores(training_texts, texts):
    """Yield trigram scores from quantised counts, stored in dicts to avoid false positives."""
    counts = Counter()
    context_totals = Counter()
    successor_counts = Counter()
    for tokens in map(tokens_of, training_texts):
        counts.update(
            tokens[i : i + n] for n in (1, 2, 3) for i in range(len(tokens) - n + 1)
        )
    discounted_counts = Counter(
        {
            ngram: quantise_count(n) - 0.75 * (len(ngram) > 1)
            for ngram, n in counts.items()
        }
    )
    for ngram in discounted_counts:
        context_totals[ngram[:-1]] += discounted_counts[ngram]
        successor_counts[ngram[:-1]] += 1
    smoothed_total = context_totals[()] + 0.1 * (
        sum(len(ngram) == 1 for ngram in discounted_counts) + 1
    )

    def compute_probability(ngram):
        if not (context := ngram[:-1]):
            return (discounted_counts[ngram] + 0.1) / smoothed_total
        if not context_totals[context]:
            return compute_probability(ngram[1:])
        retained_mass = 0.25 * quantise_count(context_totals[context] / 0.25)
        backoff_mass = 0.75 * quantise_count(successor_counts[context])
        return (
            min(discounted_counts[ngram], retained_mass)
            + backoff_mass * compute_probability(ngram[1:])
        ) / (retained_mass + backoff_mass)

    for tokens in map(tokens_of, texts):
        yield sum(
            math.log10(compute_probability(tokens[max(i - 2, 0) : i + 1]))
            for i in range(len(tokens))
        )


def generate_markov_texts(seed: int, num_texts: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has four possible successors."""
    rng, texts = random.Random(seed), []
    for _ in range(num_texts):
        word_ids = [rng.randrange(300)]
        for _ in range(rng.randint(5, 80)):
            word_ids.append((7 * word_ids[-1] + rng.randrange(4)) % 300)
        texts.append(" ".join(VOCABULARY[word_id] for word_id in word_ids))
    return texts


def forbid_filter_or_probe_transfer(monkeypatch):
    monkeypatch.setattr(
        language_model, "probe", lambda *_: pytest.fail("the n-grams travelled again")
    )
    monkeypatch.setattr(
        bloom.CountFilter, "collect", lambda _: pytest.fail("the filter was collected")
    )


TRAINING_TEXTS = [*generate_markov_texts(1, 400), *EDGE_CASE_TEXTS, "ONE one One"]
SCORING_TEXTS = [
    *generate_markov_texts(2, 60),
    *EDGE_CASE_TEXTS,
    "one",
    "never seen",
    " ".join(generate_markov_texts(3, 300)),
]


@pytest.fixture(scope="module")
def model(small):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(bloom, "SEGMENT_ENTRIES", 5000)
        return train_language_model(
            create_documents_df(small, [(None, text) for text in TRAINING_TEXTS])
        )


def test_filter_never_undercounts_and_rarely_overcounts(small):
    keys, absent_keys = mix64(np.arange(1, 40_001, dtype=np.uint64)).reshape(2, -1)
    counts = np.random.default_rng(1).zipf(1.5, len(keys)).tolist()
    counts_df = create_local_df(
        small, zip(keys.view(np.int64).tolist(), counts), "key long, count long"
    )
    bits = bloom.build_filter(counts_df).collect()
    actual = bloom.read_counts(bits, keys)
    expected = np.array([quantise_count(n) for n in counts])
    assert (actual >= expected).all() and np.mean(actual > expected) < 0.01
    assert np.mean(bloom.read_counts(bits, absent_keys) > 0) < 0.01


@pytest.mark.parametrize("order", [1, 2, 3])
def test_filter_contains_all_training_ngrams(model, order):
    tokens = Tokens([(text or "").encode() for text in TRAINING_TEXTS])
    keys, counts = np.unique(tokens.keys(order), return_counts=True)
    actual = ngram_filter.make_in_memory_reader(model.counts.collect())(
        keys, order, ngram_filter.COUNT
    )
    assert counts.min() == 1 and (actual >= [quantise_count(n) for n in counts]).all()


def test_singleton_ngrams_contribute_to_score(small, monkeypatch):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4096)
    docs_df = create_documents_df(small, [(1, "a b c"), (2, "c b a")])
    trained_model = train_language_model(docs_df.filter("doc_id = 1"))
    unigram_prob = 1.1 / 4.5
    bigram_prob = 0.25 + 0.75 * unigram_prob
    trigram_prob = 0.25 + 0.75 * bigram_prob
    expected = [
        math.log10(unigram_prob * bigram_prob * trigram_prob**2),
        math.log10(unigram_prob * (0.75 * unigram_prob) ** 3),
    ]
    assert_same_rows(
        score_texts(docs_df, trained_model).drop("text").collect(),
        enumerate(expected, 1),
    )


def test_scores_match_reference_except_for_false_positives(small, model):
    actual = [
        row.score
        for row in sorted(
            score_texts(
                create_documents_df(small, enumerate(SCORING_TEXTS)), model
            ).collect()
        )
    ]
    expected = list(reference_trigram_scores(TRAINING_TEXTS, SCORING_TEXTS))
    assert sum(actual) == pytest.approx(sum(expected), rel=0.01)
    assert (
        sum(math.isclose(a, b) for a, b in zip(actual, expected))
        > len(SCORING_TEXTS) / 4
    )


def test_scores_are_exact_when_oversized_filter_has_no_false_positives(
    small, monkeypatch
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4096)
    large_filter_model = train_language_model(
        create_documents_df(small, enumerate(TRAINING_TEXTS))
    )
    result_df = score_texts(
        create_documents_df(small, enumerate(SCORING_TEXTS)), large_filter_model
    ).drop("text")
    assert_same_rows(
        result_df.collect(),
        enumerate(reference_trigram_scores(TRAINING_TEXTS, SCORING_TEXTS)),
    )


def test_shuffle_and_broadcast_scores_match(small, model):
    docs_df = corpus.with_colliding_columns(
        create_documents_df(small, [(None, text) for text in SCORING_TEXTS])
    )
    shuffle_rows = score_texts(docs_df, model, max_broadcast_bytes=0).collect()
    corpus.assert_colliding_columns_preserved(shuffle_rows)
    assert model.counts.segment_count > 1
    assert_same_rows(shuffle_rows, score_texts(docs_df, model).collect())


def test_baseline_avoids_extra_scan_when_filter_is_not_broadcast(
    small, model, monkeypatch
):
    docs_df = corpus.with_colliding_columns(
        create_documents_df(small, [(None, text) for text in SCORING_TEXTS])
    )
    expected_df = score_with_baseline(docs_df, model)
    monkeypatch.setattr(
        ngrams, "per_text", lambda *_: pytest.fail("the texts were split again")
    )
    result_df = score_with_baseline(docs_df, model, max_broadcast_bytes=0)
    assert sorted(result_df.columns) == sorted(expected_df.columns)
    aligned_rows = [
        [row[name] for name in expected_df.columns] for row in result_df.collect()
    ]
    assert_same_rows(aligned_rows, expected_df.collect())


def test_batching_and_partitioning_preserve_scores_and_other_columns(
    small, model, monkeypatch
):
    monkeypatch.setattr(ngram_filter, "WAVE_TOKENS", 100)
    monkeypatch.setattr(bloom, "SEGMENT_ENTRIES", 500)
    batched_model = train_language_model(
        create_documents_df(small, enumerate(TRAINING_TEXTS))
    )
    docs_df = create_documents_df(small, enumerate(SCORING_TEXTS)).selectExpr(
        "*",
        "timestamp_seconds(doc_id) AS seen",
        "map('a', array(doc_id)) AS tags",
        "'' AS score",
    )
    for input_df in (docs_df, docs_df.filter("text IS NULL")):
        actual = sorted(
            score_texts(input_df, batched_model, max_broadcast_bytes=0).collect()
        )
        assert actual and actual == sorted(score_texts(input_df, model).collect())


@pytest.mark.parametrize("wave_tokens", [100, ngram_filter.WAVE_TOKENS])
def test_probing_corpus_during_training_gives_same_scores(
    small, model, monkeypatch, wave_tokens
):
    monkeypatch.setattr(ngram_filter, "WAVE_TOKENS", wave_tokens)
    rows = (
        [(1, text) for text in TRAINING_TEXTS]
        + [(None, text) for text in SCORING_TEXTS]
        + [(2, "one one")]
    )
    random.Random(1).shuffle(rows)
    docs_df = corpus.with_colliding_columns(create_documents_df(small, rows))
    expected_df = score_with_baseline(docs_df, model)
    trained_model = train_language_model(docs_df, learn_from=F.expr("doc_id = 1"))
    assert sorted(trained_model.counts.segments.collect()) == sorted(
        model.counts.segments.collect()
    )
    forbid_filter_or_probe_transfer(monkeypatch)
    actual = score_with_baseline(docs_df, trained_model).collect()
    assert_same_rows(
        [[row[name] for name in expected_df.columns] for row in actual],
        expected_df.collect(),
    )


@pytest.mark.parametrize("order, last_learned", [(1, 2), (4, 2), (3, 0)])
def test_training_with_predicate_matches_training_on_filtered_rows(
    small, order, last_learned
):
    docs_df = create_documents_df(
        small, enumerate(["a b", "a b c d a b c d", None, "x y a b c"])
    )
    is_training_row = F.col("doc_id") <= last_learned
    trained_model = train_language_model(docs_df, order, is_training_row)
    assert (trained_model.corpus is None) == (last_learned == 0)
    expected_df = score_with_baseline(
        docs_df, train_language_model(docs_df.filter(is_training_row), order)
    )
    assert_same_rows(
        score_with_baseline(docs_df, trained_model).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("texts", [[], TRAINING_TEXTS])
def test_query_shuffles_ngrams_only_for_counting(small, tmp_path, monkeypatch, texts):
    create_documents_df(small, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    forbid_filter_or_probe_transfer(monkeypatch)
    assert language_scores(small, str(tmp_path)).filter("score < 0").count() == len(
        texts
    )


@pytest.mark.parametrize(
    "numbers", [[], [0], [255, 1], [256, 0], [1 << 16], [3, (1 << 64) - 1]]
)
def test_pack_numbers_round_trips_any_integer_width(numbers):
    packed = blobs.pack_numbers(np.array(numbers, np.uint64))
    assert blobs.unpack_numbers(packed).tolist() == numbers


def test_word_counts_are_exact_whether_broadcast_or_joined(small, model):
    docs_df = corpus.with_colliding_columns(
        create_documents_df(small, [(None, text) for text in SCORING_TEXTS])
    )
    actual = score_by_word_counts(
        docs_df, model.word_counts, max_broadcast_words=300
    ).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert_same_rows(
        [row[-4:] for row in actual],
        reference_unigram_scores(TRAINING_TEXTS, SCORING_TEXTS),
    )


def test_untrained_model_assigns_probability_one(small):
    docs_df = create_documents_df(small, [(1, "any words")])
    assert (
        score_texts(docs_df, train_language_model(docs_df.limit(0))).first().score == 0
    )


def test_query_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, generated_corpus
):
    rows = corpus.read_table_rows(generated_corpus, "documents")
    held_out_flags = [zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0 for row in rows]
    training_texts = [
        row["text"] for row, held_out in zip(rows, held_out_flags) if not held_out
    ]
    baselines = reference_unigram_scores(training_texts, [row["text"] for row in rows])
    actual = language_scores(spark, generated_corpus).collect()
    expected = [
        (row["doc_id"], held_out, *baseline)
        for row, held_out, baseline in zip(rows, held_out_flags, baselines)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
