"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Two generative bag-of-hashed-n-grams models are fitted, one to the target texts and one to the raw
corpus. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample of k documents
without replacement.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import GOLDEN_GAMMA, window_hashes
from footfall.llm.frames import (
    per_text,
    text_bytes,
    iter_text_chunks,
    with_struct_fields,
)
from footfall.llm.words import WORD_CHAR_TABLE, NON_WHITESPACE_TABLE, Words
from footfall.scratch import materialize

BUCKET_BITS = 12
# Average pseudocount per bucket for the target model, distributed as in the raw corpus. Buckets
# with little evidence from the target then have a neutral effect on a document's weight.
PRIOR_COUNT = 2.0

_PUNCTUATION_RUNS = bytes(
    a and not b for a, b in zip(NON_WHITESPACE_TABLE, WORD_CHAR_TABLE)
)
_RANK_ERROR = 1e-3


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each of the ``2 ** bucket_bits`` buckets.

    Every n-gram in every text is counted. If the target is empty, all ratios are one.
    """
    target_counts = _count_by_bucket(target, bucket_bits)
    raw_counts = _count_by_bucket(raw, bucket_bits)
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + PRIOR_COUNT * len(raw_probs) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, noisy ``sampling_key`` and ``kept`` flag.

    Keeps the top ``share`` of rows by sampling key, rounding the row count up. The noise is a hash
    of the seed, id and text, so the sample is deterministic. Rows with the same id and text tie and
    are kept or dropped together. A null or empty text has a log weight of 0, and a null id is
    treated like any other id.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    bucket_bits = len(log_ratios).bit_length() - 1

    def sum_log_ratios(texts: Sequence[bytes]):
        text_indices, buckets = _hash_ngrams(texts, bucket_bits)
        return [np.bincount(text_indices, log_ratios[buckets], len(texts))]

    uniform_sql = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5D) / {2**52}"
    )
    weighted = with_struct_fields(
        docs.select("doc_id", "text"),
        per_text(sum_log_ratios, "log_weight double")(text_bytes()),
    )
    keyed = weighted.selectExpr(
        "doc_id", "log_weight", f"log_weight - ln(-ln({uniform_sql})) AS sampling_key"
    )
    keyed = materialize(keyed, "importance")
    count = keyed.count()
    threshold = kth_largest(
        keyed.select("sampling_key"), math.ceil(round(share * count, 6)), count
    )
    return keyed.withColumn("kept", F.col("sampling_key") >= threshold)


def kth_largest(df: DataFrame, k: int, count: int) -> float:
    """Return the exact k-th largest of a materialized column's ``count`` values (inf if k is 0).

    Approximate quantiles bracket the result, and exact counts give its rank within those bounds.
    Each pass retains less than 1% of the values, without sorting or shuffling them.
    """
    df, value = df.toDF("value"), F.col("value")
    while k > 0:
        quantile = (count - k + 0.5) / count
        margin = 2 * _RANK_ERROR + 1 / count
        quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        low, high = df.approxQuantile("value", quantile_bounds, _RANK_ERROR)
        counts = df.agg(F.count_if(value >= high), F.count_if(value > low))
        num_at_least_high, num_above_low = counts.first()
        if num_at_least_high >= k:
            return high
        if num_above_low < k:
            return low
        df = df.filter((value > low) & (value < high))
        k = k - num_at_least_high
        count = num_above_low - num_at_least_high
    return math.inf


def _hash_ngrams(
    texts: Sequence[bytes], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram, bigram and punctuation run."""
    words = Words(texts, WORD_CHAR_TABLE, lower=True)
    punctuation = Words(texts, _PUNCTUATION_RUNS)
    bigram_starts = np.flatnonzero(words.remaining > 1)
    bigram_hashes = window_hashes(words.hashes, 2)[bigram_starts]
    # Bigrams of a repeated word are too rare to estimate individually, so they share a bucket.
    bigram_hashes[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]] = (
        GOLDEN_GAMMA
    )
    hashes = np.concatenate([words.hashes, bigram_hashes, punctuation.hashes])
    text_indices = np.concatenate(
        [words.text_of, words.text_of[bigram_starts], punctuation.text_of]
    )
    return text_indices, (hashes >> 64 - bucket_bits).view(np.int64)


def _count_by_bucket(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch[0]):
                counts += np.bincount(
                    _hash_ngrams(texts, bucket_bits)[1], minlength=len(counts)
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    task_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count, "bucket long, n long"
    )
    totals = task_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
    )
