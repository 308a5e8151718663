"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Smoothing uses interpolated absolute discounting. ``DISCOUNT``, a fraction of one occurrence, is
moved from each n-gram's count to the next lower-order model, so even singletons retain some mass:

    P(word | context) = (discounted(context, word) + backoff(context) * P(word | shorter context))
                        / (discounted(context) + backoff(context))

The filter stores every word and n-gram count, plus the discounted and backoff mass of the contexts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.blobs import pack_rows, unpack_rows
from footfall.llm.bloom import CountFilter, quantised_count_sql
from footfall.llm.frames import (
    per_text,
    text_bytes,
    iter_text_chunks,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from footfall.llm.ngram_filter import (
    COUNT,
    DISCOUNT,
    FilterReader,
    make_probe_reader,
    make_in_memory_reader,
    build_ngram_filter,
    make_precomputed_reader,
    probe,
    read_context_sums,
    wave_count,
)
from footfall.llm.ngrams import (
    SCORED_BYTES,
    SMOOTHING,
    TextSummary,
    Tokens,
    score_by_word_counts,
)
from footfall.operators.frames import union_all
from footfall.scratch import Materializer, materialize

MAX_BROADCAST_BYTES = 256 << 20
# When the filter is not broadcast, its segments are probed for this many bytes of text at a time.
BLOCK_BYTES = 2 << 20
# Stored tokens share a vocabulary, so larger blocks are more efficient. Fits a whole Arrow batch.
TOKEN_BLOCK_BYTES = 5 << 20

_BYTES_PER_TOKEN = 6


class ProbedCorpus(NamedTuple):
    """A DataFrame, its materialized blocks of rows and tokens, and each block's probe results."""

    docs: DataFrame
    blocks: DataFrame
    answers: DataFrame
    expected_tokens: int


class LanguageModel(NamedTuple):
    """A trained model. ``word_counts`` is exact, whereas the filter stores quantised counts."""

    order: int
    counts: CountFilter
    word_counts: DataFrame
    word_mass: float
    corpus: ProbedCorpus | None = None


def train_language_model(
    docs: DataFrame, order: int = 3, learn_from: Column | None = None
) -> LanguageModel:
    """Count every n-gram in the texts and store the counts in a Bloom filter sized to the corpus.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token.
    Rows are not deduplicated. A model trained on an empty corpus gives every token probability one.

    To score the same corpus afterwards, pass all of it and select the training rows with the
    ``learn_from`` predicate. The model is trained on those rows only. If they hold at least half of
    the text, the filter is probed for all rows while it is built, so ``score_with_baseline`` on the
    same DataFrame does not tokenize the texts or shuffle their n-grams again.
    """
    with workspace(docs.sparkSession) as store:
        if learn_from is None:
            blocks = store(_build_token_blocks(docs.select("text"), F.lit(True)))
        else:
            blocks = materialize(_build_token_blocks(docs, learn_from), "blocks")
        size, train_size = (
            n or 0 for n in blocks.agg(F.sum("size"), F.sum("learned_size")).first()
        )
        # Segments are sized for the training rows, so far more probes would not fit in a task.
        should_probe = learn_from is not None and size <= 2 * train_size
        counts, word_counts, probe_results = build_ngram_filter(
            blocks, order, train_size // _BYTES_PER_TOKEN, should_probe
        )
    mass = word_counts.selectExpr(
        f"sum({quantised_count_sql('count')} + {SMOOTHING}D)"
    ).first()[0]
    corpus = (
        ProbedCorpus(docs, blocks, probe_results, size // _BYTES_PER_TOKEN)
        if should_probe
        else None
    )
    return LanguageModel(order, counts, word_counts, (mass or 0) + SMOOTHING, corpus)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each text's log10 probability as ``score``.

    If the filter fits in ``max_broadcast_bytes``, it is broadcast and scoring takes a single scan.
    Otherwise the probes are shuffled to the filter's segments, which gives the same result.

    Rows are scored independently, regardless of id. A null or empty text is a single end token.
    """
    if model.counts.size > max_broadcast_bytes:
        return _score_by_shuffle(model, docs)
    scorer = _make_broadcast_scorer(model)
    score_udf = per_text(
        lambda texts: [scorer(Tokens(texts))], "score double", SCORED_BYTES
    )
    return with_struct_fields(docs, score_udf(text_bytes()))


def score_with_baseline(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``score_texts`` and ``score_by_word_counts`` in a single scan, dropping ``text``."""
    if model.corpus and model.corpus.docs is docs:
        with workspace(docs.sparkSession) as store:
            scan = partial(_score_corpus, model, store)
            scored = score_by_word_counts(docs, model.word_counts, scan=scan)
        # Move the score to the end to match the column order of the broadcast path.
        return with_struct_fields(scored, F.struct("score"))
    if model.counts.size > max_broadcast_bytes:
        return score_by_word_counts(
            docs, model.word_counts, scan=partial(_score_by_shuffle, model)
        )
    return score_by_word_counts(
        docs, model.word_counts, score=_make_broadcast_scorer(model)
    )


def _make_broadcast_scorer(model: LanguageModel) -> Callable[[Tokens], np.ndarray]:
    broadcast = model.word_counts.sparkSession.sparkContext.broadcast(
        model.counts.collect()
    )
    order, word_mass = model.order, model.word_mass

    def score_tokens(tokens: Tokens) -> np.ndarray:
        return _log_probabilities(
            tokens, make_in_memory_reader(broadcast.value), order, word_mass
        )

    return score_tokens


def _log_probabilities(
    tokens: Tokens, read: FilterReader, order: int, word_mass: float
) -> np.ndarray:
    """Return the log10 probability of each text.

    Each distinct n-gram is probed once, and its count is used only if its prefix and suffix were
    also found. This eliminates most Bloom filter false positives.
    """
    keys, key_indices = tokens.word_keys
    counts = read(keys, 1, COUNT)
    probs = np.minimum((counts + SMOOTHING) / word_mass, 1).take(key_indices)
    found = (counts > 0).take(key_indices)
    next_probs = probs[1:]
    in_same_text = tokens.place[1:] > 0
    for length in range(1, min(order, tokens.counts.max())):
        # Each n-gram found in the filter is the context for the next token.
        has_context = found[:-1] & in_same_text
        discounted, backoff = (
            sums.take(key_indices[:-1])
            for sums in read_context_sums(read, keys, length)
        )
        total_mass = discounted + backoff
        np.multiply(next_probs, backoff / total_mass, out=next_probs, where=has_context)

        keys, key_indices = tokens.distinct_keys(length + 1)
        ngram_counts = read(keys, length + 1, COUNT).take(key_indices[1:])
        ngram_counts *= has_context & found[1:]
        next_probs += (
            np.minimum(np.maximum(ngram_counts - DISCOUNT, 0), discounted) / total_mass
        )
        found = np.append(False, ngram_counts > 0)
    return tokens.sums(np.log10(probs))


def _build_token_blocks(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Pack rows into blocks, replacing their texts with tokens."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flag_idx = batch.num_columns - 1
            text_idx = batch.schema.get_field_index("text")
            train_mask = batch[flag_idx].to_numpy(zero_copy_only=False)
            metadata = batch.remove_column(flag_idx).set_column(
                text_idx, "text", pa.nulls(len(batch))
            )
            for row_slice, texts in iter_text_chunks(
                _get_binary_texts(batch), TOKEN_BLOCK_BYTES
            ):
                sizes = np.array([len(text) + 1 for text in texts])
                block = {
                    "rows": pack_rows(metadata[row_slice]),
                    "tokens": Tokens(texts).packed(),
                    "learned": train_mask[row_slice].tobytes(),
                    "size": sizes.sum(),
                    "learned_size": sizes[train_mask[row_slice]].sum(),
                }
                yield pa.RecordBatch.from_pylist([block])

    flagged = _with_safe_column_names(
        docs.withColumn(temp_column_name(), F.coalesce(learn_from, F.lit(False)))
    )
    schema = "rows binary, tokens array<binary>, learned binary, size long, learned_size long"
    blocks = flagged.withColumn("text", text_bytes()).mapInArrow(pack_blocks, schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _score_corpus(
    model: LanguageModel, store: Materializer, docs: DataFrame, digest: TextSummary
) -> DataFrame:
    """Score the model's corpus in waves of blocks, reusing the probe results from training."""
    corpus, scored_waves = model.corpus, []
    num_waves = wave_count(corpus.expected_tokens)
    for wave in range(num_waves):
        in_wave = f"pmod(xxhash64(block), {num_waves}) = {wave}"
        blocks = corpus.blocks.where(in_wave)
        probe_results = corpus.answers.where(in_wave)
        scored_waves.append(
            store(_score_blocks(model, blocks, probe_results, docs, digest))
        )
    return union_all(scored_waves)


def _score_by_shuffle(
    model: LanguageModel, docs: DataFrame, digest: TextSummary | None = None
) -> DataFrame:
    """Materialize the rows in blocks, then probe the filter for each block and score it."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(
                _get_binary_texts(batch), BLOCK_BYTES
            ):
                size = sum(len(text) + 1 for text in texts)
                yield pa.record_batch(
                    {"rows": [pack_rows(batch[row_slice])], "size": [size]}
                )

    blocks = _with_safe_column_names(docs).mapInArrow(
        pack_blocks, "rows binary, size long"
    )
    with workspace(docs.sparkSession):
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
    expected_tokens = (blocks.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_TOKEN
    probe_results = probe(
        model.counts, blocks, _iter_token_chunks, model.order, expected_tokens
    )
    return _score_blocks(model, blocks, probe_results, docs, digest)


def _score_blocks(
    model: LanguageModel,
    blocks: DataFrame,
    probe_results: DataFrame,
    docs: DataFrame,
    digest: TextSummary | None,
) -> DataFrame:
    """Score the materialized blocks of ``docs`` using their filter probe results.

    If ``digest`` is given, it is computed from the same tokens and replaces the ``text`` column.
    """
    order, word_mass, docs = model.order, model.word_mass, docs.drop("score")
    output_cols = [*docs.drop("text").columns, digest.name] if digest else docs.columns
    docs = _with_safe_column_names(docs)
    schema = StructType(
        [field for field in docs.schema if not digest or field.name != "text"]
    )
    if digest:
        schema.add(digest.name, StructType.fromDDL(digest.fields))
    schema.add("score", "double")
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, probe_results: pa.Table) -> pa.Table:
        rows = unpack_rows(block["rows"][0].as_py())
        columns = rows.columns
        if "tokens" in block.column_names:
            tokens = Tokens.unpacked(block["tokens"][0].as_py())
            reader = make_precomputed_reader(probe_results)
        else:
            tokens = Tokens(_get_binary_texts(rows).to_pylist())
            reader = make_probe_reader(probe_results)
        if digest:
            digest_type = arrow_schema.field(digest.name).type
            values = pa.StructArray.from_arrays(
                digest.values(tokens), [f.name for f in digest_type]
            )
            columns = [*rows.drop_columns("text").columns, values.cast(digest_type)]
        scores = _log_probabilities(tokens, reader, order, word_mass)
        return pa.Table.from_arrays([*columns, pa.array(scores)], schema=arrow_schema)

    cogrouped = blocks.groupBy("block").cogroup(probe_results.groupBy("block"))
    return cogrouped.applyInArrow(score_block, schema).toDF(*output_cols, "score")


def _with_safe_column_names(docs: DataFrame) -> DataFrame:
    """Drop ``score`` and rename non-text columns, as Arrow UDFs reject some names (e.g. dotted)."""
    docs = docs.drop("score")
    return docs.toDF(
        *(
            "text" if name.lower() == "text" else temp_column_name()
            for name in docs.columns
        )
    )


def _get_binary_texts(rows: pa.RecordBatch) -> pa.Array:
    return rows["text"].cast(pa.binary()).fill_null(b"")


def _iter_token_chunks(block: bytes) -> Iterator[Tokens]:
    return (
        Tokens(texts)
        for _, texts in iter_text_chunks(_get_binary_texts(unpack_rows(block)))
    )
