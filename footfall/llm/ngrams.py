"""Tokenization, n-gram hashing and unigram scoring from exact word counts."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    factorise,
    lookup_hashes,
    build_hash_index,
    argsort_hashes,
    mix64,
)
from footfall.llm.blobs import pack_numbers, unpack_numbers
from footfall.llm.frames import (
    per_text,
    text_bytes,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from footfall.llm.words import Words
from footfall.scratch import materialize

# Additive smoothing: the pseudocount added to every word, including the unknown word.
SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 23
# Score texts in large chunks so that more n-grams repeat within each chunk.
SCORED_BYTES = 1 << 20


class Tokens:
    """Hashed, ASCII-lowercased words for a batch of texts, with an end token after each text."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, lower=True)
        self._hold(
            np.insert(words.hashes, words.bounds[1:], GOLDEN_GAMMA), words.counts + 1
        )

    @classmethod
    def unpacked(cls, blobs: Sequence[bytes]) -> "Tokens":
        """Deserialise the output of ``packed``, which is much cheaper than tokenizing again."""
        vocabulary, ranks, counts = map(unpack_numbers, blobs)
        tokens = cls.__new__(cls)
        tokens._hold(vocabulary.astype(np.uint64).take(ranks), counts.astype(np.int64))
        return tokens

    def packed(self) -> list[bytes]:
        """Serialise as the vocabulary (most frequent first), token ranks and text lengths."""
        vocabulary, inverse = factorise(self.hashes)
        by_frequency = np.argsort(-np.bincount(inverse))
        ranks = np.empty(len(vocabulary), np.uint32)
        ranks[by_frequency] = np.arange(len(vocabulary))
        parts = vocabulary.take(by_frequency), ranks.take(inverse), self.counts
        return [pack_numbers(part) for part in parts]

    def _hold(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes, self.counts = hashes, counts
        self.short_hashes = self.hashes.astype(np.uint32) | 1
        text_starts = np.repeat(group_offsets(self.counts)[:-1], self.counts)
        self.place = np.arange(len(self.hashes)) - text_starts
        self._keys_at: dict[int, np.ndarray] = {}

    def parts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the two ``ngram_keys`` inputs for the n-gram ending at each token.

        These are the context key and the last word's short hash, or the word hash and zero for
        unigrams. They are only valid for tokens whose ``place`` is at least ``order - 1``.
        """
        if order == 1:
            return self.hashes, np.zeros(len(self.hashes), np.uint32)
        return np.roll(self._ending_at(order - 1), 1), self.short_hashes

    def keys(self, order: int) -> np.ndarray:
        """Return the key of each n-gram of the given order."""
        keys = self._ending_at(order)
        return keys if order == 1 else keys[self.place >= order - 1]

    def distinct_keys(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct ``keys`` and each token's index into them (0 if no n-gram)."""
        inverse = np.zeros(len(self.hashes), np.int64)
        keys, inverse[self.place >= order - 1] = factorise(self.keys(order))
        return keys, inverse

    @cached_property
    def word_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct unigram keys and each token's index into them."""
        return factorise(self.keys(1))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, group_offsets(self.counts)[:-1])

    def _ending_at(self, order: int) -> np.ndarray:
        if order not in self._keys_at:
            self._keys_at[order] = ngram_keys(*self.parts(order))
        return self._keys_at[order]


class TextSummary(NamedTuple):
    """A struct column that replaces ``text``: its name, DDL schema and value function."""

    name: str
    fields: str
    values: Callable[[Tokens], Sequence]


def digested(docs: DataFrame, digest: TextSummary) -> DataFrame:
    """Replace ``text`` with the summary column defined by ``digest``, in a single scan."""
    summary_udf = per_text(
        lambda texts: digest.values(Tokens(texts)), digest.fields, SCORED_BYTES
    )
    return docs.withColumn(digest.name, summary_udf(text_bytes())).drop("text")


def ngram_keys(contexts: np.ndarray, last_words: np.ndarray) -> np.ndarray:
    """Compute the 64-bit key of each n-gram."""
    return mix64(contexts * GOLDEN_GAMMA + last_words)


def score_by_word_counts(
    docs: DataFrame,
    word_counts: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    scan: Callable[[DataFrame, TextSummary], DataFrame] = digested,
    **extra_scorers: Callable[[Tokens], np.ndarray],
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the text's log10 probability under a smoothed unigram model of ``word_counts``,
    the baseline for higher-order models. Words with a relative frequency above
    ``1 / max_broadcast_words`` are broadcast, which caps the broadcast at that many words. Rarer
    words are joined. Rows are scored independently, and a null text counts as one end token.

    Each of ``extra_scorers`` adds a column computed from the same tokens. Callers that already make
    a pass over the tokens can supply it as ``scan`` to avoid tokenizing the texts again.
    """
    total_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    is_frequent = F.col("count") > total_tokens / max_broadcast_words
    frequent_words = word_counts.filter(is_frequent).select("key", "count").toArrow()
    keys = frequent_words["key"].to_numpy().view(np.uint64)
    sort_order = argsort_hashes(keys)
    # Lookup misses index the last weight, which is zero.
    weights = np.append(
        np.log10(1 + frequent_words["count"].to_numpy()[sort_order] / SMOOTHING), 0
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (keys[sort_order], build_hash_index(keys[sort_order]), weights)
    )

    def score_tokens(tokens: Tokens):
        frequent_keys, hash_index, frequent_weights = broadcast_table.value
        word_keys, inverse = tokens.word_keys
        match_indices = lookup_hashes(frequent_keys, hash_index, word_keys)
        is_rare = (match_indices < 0)[inverse]
        rare_keys = word_keys[inverse[is_rare]].view(np.int64)
        rare_keys_by_text = pa.ListArray.from_arrays(
            group_offsets(tokens.sums(is_rare)), rare_keys
        )
        extra_scores = (scorer(tokens) for scorer in extra_scorers.values())
        return (
            tokens.counts,
            tokens.sums(frequent_weights[match_indices][inverse]),
            rare_keys_by_text,
            *extra_scores,
        )

    row_id_col = temp_column_name()
    summary_col = temp_column_name()
    rare_col = temp_column_name()
    fields = "n_tokens long, weight double, rest array<long>"
    fields += "".join(f", {name} double" for name in extra_scorers)
    summaries = scan(docs, TextSummary(summary_col, fields, score_tokens)).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    with workspace(docs.sparkSession):
        summaries = materialize(summaries, "word-scores")
    rare_word_scores = (
        summaries.selectExpr(row_id_col, f"explode({summary_col}.rest) AS key")
        .join(word_counts.filter(~is_frequent), "key")
        .groupBy(row_id_col)
        .agg(
            F.expr(
                f"struct(count(*) AS known, sum(log10(1 + count / {SMOOTHING}D)) AS weight)"
                f" AS {rare_col}"
            )
        )
    )
    unknown_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
    )
    scores = named_columns(
        n_tokens=f"{summary_col}.n_tokens",
        n_known=f"{summary_col}.n_tokens - size({summary_col}.rest) + coalesce({rare_col}.known, 0)",
        train_tokens=f"{total_tokens}L",
        base_score=f"{summary_col}.n_tokens * {unknown_log_prob}D + {summary_col}.weight + coalesce({rare_col}.weight, 0)",
        **{name: f"{summary_col}.{name}" for name in extra_scorers},
    )
    return with_struct_fields(
        summaries.join(rare_word_scores, row_id_col, "left"), F.struct(*scores)
    ).drop(row_id_col, summary_col, rare_col)
