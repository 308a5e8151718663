"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts but rarely label clean ones. Given the class prior, the risk on clean
texts can be estimated as the risk on unlabelled texts minus the contribution of the toxic ones. The
non-negative risk estimator (Kiryo et al., 2017) keeps that difference from going below zero, which
would otherwise happen when the model overfits the positive examples.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    group_offsets,
    lookup_hashes,
    build_hash_index,
    find_runs,
)
from footfall.llm.frames import (
    deduplicate_by_doc_id,
    per_text,
    sample_ids,
    text_bytes,
    with_struct_fields,
    join_texts,
    workspace,
)
from footfall.llm.words import WORD_CHAR_TABLE, Words, hash_spans

MAX_POSITIVES = 20_000
MAX_UNLABELLED = 50_000
MAX_TERMS = 20_000

# Longer words also emit a prefix of this length as a stem, to match inflections and compounds.
STEM_BYTES = 6
# Log-likelihood ratio above which a term is considered more frequent in toxic texts.
MIN_EVIDENCE = 4.0
# Features are term counts per 200 words, smoothed by adding 100 to the text length and capped at 2.
PER_WORDS, EXTRA_WORDS, MAX_VALUE = 200, 100, 2.0

STEPS, STEP_SIZE, WEIGHT_DECAY = 300, 0.05, 0.01
# Low bits dropped from a term's hash to make room for the text's index within its chunk.
_TEXT_BITS = 16


class ToxicityModel(NamedTuple):
    """Linear model with one weight for each of the sorted term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model, using the documents whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of all documents that are toxic. Spark counts terms across the corpus
    and selects the ``max_terms`` most predictive. Their weights are fitted on uniform samples of at
    most ``max_positives`` confirmed documents and ``max_unlabelled`` from the whole corpus.

    Rows with a null id are ignored, and the rest are deduplicated by id. If there are no positives
    or no predictive terms, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    positives = sample_ids(
        confirmed.selectExpr("doc_id", "true AS positive"), max_positives
    )
    unlabelled = sample_ids(
        docs.selectExpr("doc_id", "false AS positive"), max_unlabelled
    )
    label_aggs = named_columns(
        is_positive="any(positive)", is_unlabelled="any(NOT positive)"
    )
    with workspace(docs.sparkSession) as store:
        term_counts = store(
            _count_terms(_label_positives(docs, confirmed, max_positives))
        )
        terms, llr = _select_predictive_terms(term_counts, max_terms)
        if not len(terms):
            return ToxicityModel(
                terms, llr, float(np.log((prior + 1e-9) / (1 - prior + 1e-9)))
            )
        sample = store(
            join_texts(
                positives.union(unlabelled).groupBy("doc_id").agg(*label_aggs), docs
            )
        )
        examples = _collect_training_examples(sample, terms)
    # Scale features by log-likelihood ratio so that weight decay penalises uncertain terms most.
    scales = np.minimum(np.sqrt(llr / 10), 2)
    columns = examples["columns"].flatten().to_numpy()
    weights, bias = minimise_risk(
        examples["columns"].value_parent_indices().to_numpy(),
        columns,
        examples["values"].flatten().to_numpy() * scales[columns],
        examples["is_positive"].to_numpy(zero_copy_only=False),
        examples["is_unlabelled"].to_numpy(zero_copy_only=False),
        prior,
    )
    # Terms absent from the sample get zero weight.
    weights = np.pad(weights, (0, len(terms) - len(weights)))
    return ToxicityModel(terms, weights * scales, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, where 0.5 or higher is considered toxic.

    The score depends only on the text. Null or empty text scores like text with no model terms.
    """

    def score(texts: Sequence[bytes]):
        rows, columns, values = _build_term_matrix(texts, model.terms)
        logits = model.bias + np.bincount(
            rows, values * model.weights[columns], len(texts)
        )
        return [_sigmoid(logits)]

    return with_struct_fields(docs, per_text(score, "score double")(text_bytes()))


def minimise_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam, minimising the non-negative PU risk under sigmoid loss.

    The examples are a sparse matrix in COO format. Weights are constrained to be non-negative so
    that no amount of benign words can offset a toxic term.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    num_features = int(columns.max(initial=0)) + 1
    parameters, momentum, variance = np.zeros((3, num_features + 1))
    for step in range(1, STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        scores = _sigmoid(
            bias + np.bincount(rows, values * weights[columns], len(pos_weights))
        )
        # A clean-class risk below zero indicates overfitting, so ascend on that term alone.
        logit_grads = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_grads = logit_grads * scores * (1 - scores)
        decay = WEIGHT_DECAY * weights / is_positive.sum()
        gradient = np.append(
            np.bincount(columns, values * logit_grads[rows], num_features) + decay,
            logit_grads.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        grad_rms = np.sqrt(variance / (1 - 0.99**step)) + 1e-4
        parameters -= STEP_SIZE * momentum / (1 - 0.9**step) / grad_rms
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and value of each text's distinct words and stems, by text."""
    words = Words(texts, WORD_CHAR_TABLE, lower=True)
    long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = ~hash_spans(
        words.data, words.starts[long_words], words.starts[long_words] + STEM_BYTES
    )
    text_idx = np.concatenate([words.text_of, words.text_of[long_words]]).astype(
        np.uint64
    )
    keys = np.sort(
        text_idx << 64 - _TEXT_BITS
        | np.concatenate([words.hashes, stems]) >> _TEXT_BITS
    )
    starts, counts = find_runs(keys)
    rows = (keys[starts] >> 64 - _TEXT_BITS).view(np.int64)
    values = np.minimum(
        counts * PER_WORDS / (words.counts[rows] + EXTRA_WORDS), MAX_VALUE
    )
    return rows, keys[starts] << _TEXT_BITS, values


def _build_term_matrix(texts: Sequence[bytes], terms: np.ndarray):
    """Build the sparse document-term matrix for the given terms, in COO format."""
    rows, hashes, values = _extract_terms(texts)
    columns = lookup_hashes(terms, build_hash_index(terms), hashes)
    return rows[columns >= 0], columns[columns >= 0], values[columns >= 0]


def _group_by_text(rows: np.ndarray, values: np.ndarray, num_texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        group_offsets(np.bincount(rows, minlength=num_texts)), values
    )


def _label_positives(
    docs: DataFrame, confirmed: DataFrame, max_broadcast_ids: int
) -> DataFrame:
    """Label each text with ``is_positive``, broadcasting the confirmed ids if there are few."""
    texts = deduplicate_by_doc_id(
        docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    )
    positive_ids = confirmed.selectExpr("doc_id", "true AS confirmed").distinct()
    if positive_ids.count() <= max_broadcast_ids:
        positive_ids = F.broadcast(positive_ids)
    labelled = texts.join(positive_ids, "doc_id", "left")
    return labelled.selectExpr("text", "confirmed IS NOT NULL AS is_positive")


def _count_terms(labelled: DataFrame) -> DataFrame:
    """Count the positive (``hits``) and remaining (``others``) documents containing each term."""

    def list_terms(texts: Sequence[bytes]):
        rows, hashes, _ = _extract_terms(texts)
        return [_group_by_text(rows, hashes.view(np.int64), len(texts))]

    with_terms = with_struct_fields(
        labelled, per_text(list_terms, "terms array<long>")(text_bytes())
    )
    exploded = with_terms.select("is_positive", F.explode("terms").alias("term"))
    return exploded.groupBy("term").agg(
        *named_columns(hits="count_if(is_positive)", others="count_if(NOT is_positive)")
    )


def _select_predictive_terms(
    term_counts: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most predictive terms, sorted by hash, and their log-likelihood ratios.

    A term must more than double the baseline odds that a document is positive.
    """
    pos_total, other_total = term_counts.selectExpr("sum(hits)", "sum(others)").first()
    if not pos_total or not other_total:
        return np.zeros(0, np.uint64), np.zeros(0)
    base_rate = pos_total / (pos_total + other_total)
    llr = (
        f"hits * ln(hits / (hits + others) / {base_rate}D)"
        f" + others * ln(greatest(others, 1) / (hits + others) / {1 - base_rate}D)"
    )
    top_terms = (
        term_counts.filter(
            f"hits > 1 AND hits > {2 * pos_total / other_total}D * others"
        )
        .selectExpr("term", f"{llr} AS evidence")
        .filter(f"evidence > {MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "term")
        .take(max_terms)
    )
    terms = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([row.evidence for row in top_terms])[order]


def _collect_training_examples(sample: DataFrame, terms: np.ndarray) -> pa.RecordBatch:
    """Collect the sample's labels and feature vectors, sorted by ``doc_id`` for determinism."""

    def vectorize(texts: Sequence[bytes]):
        rows, columns, values = _build_term_matrix(texts, terms)
        return _group_by_text(rows, columns, len(texts)), _group_by_text(
            rows, values, len(texts)
        )

    features = per_text(vectorize, "columns array<long>, values array<double>")(
        text_bytes()
    )
    examples = with_struct_fields(sample, features).drop("text").toArrow()
    return examples.sort_by("doc_id").combine_chunks().to_batches()[0]
