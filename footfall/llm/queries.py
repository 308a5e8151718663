"""Queries that run each operator on a corpus folder with the production parameters.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``.
Results use counts and digests in place of full text so that runs are cheap to store and compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_contamination
from footfall.llm.frames import sample_ids, join_texts
from footfall.llm.html_text import extract_main_text
from footfall.llm.importance import fit_log_ratios, resample
from footfall.llm.language_model import score_with_baseline, train_language_model
from footfall.llm.lines import remove_duplicate_lines
from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.packing import pack_best_fit
from footfall.llm.quality_rules import apply_quality_rules, learn_quality_rules
from footfall.llm.substrings import remove_repeated_substrings
from footfall.llm.tokens import tokenize_into_pieces
from footfall.llm.toxicity import score_toxicity, train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
MAX_TARGET_DOCUMENTS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and report removals per document."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_words=20
    )
    normalized_text = r"trim(regexp_replace(text, r'\s\s+|[\t-\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training.

    Labels supply only the confirmed positives and the class prior, never negative examples.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _holdout_condition(5)
    train_labels = (
        labels.filter(f"NOT {held_out}")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = train_labels.dropna().selectExpr("avg(int(toxic = 1))").first()[0] or 0.0
    model = train_toxicity(
        docs.filter(f"NOT {held_out}"), train_labels.filter("toxic = 1"), prior
    )
    scored = score_toxicity(docs, model)
    return scored.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and its result under the base and learned rules."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    evaluated = apply_quality_rules(
        docs.select("doc_id", "text"), learn_quality_rules(docs, labels)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probability, using a 10% holdout."""
    docs = read_table(spark, folder, "documents")
    docs = docs.selectExpr("doc_id", f"{_holdout_condition(10)} AS held_out", "text")
    model = train_language_model(docs, learn_from=~F.col("held_out"))
    scored = score_with_baseline(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 1,024-token training sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def quality_sample(
    spark: SparkSession, folder: str, max_target: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return each document's importance weight and whether importance resampling selects it.

    The target is a uniform sample of at most ``max_target`` documents labelled as good. The
    sampling fraction is the fraction of labelled documents that are good, or 1 without labels.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    doc_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    sample_fraction = doc_labels.selectExpr(
        "coalesce(avg(int(quality = 1)), 1)"
    ).first()[0]
    target = join_texts(sample_ids(doc_labels.filter("quality = 1"), max_target), docs)
    return resample(docs, fit_log_ratios(target, docs), sample_fraction)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and a digest of matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _holdout_condition(num_folds: int) -> str:
    """Build a SQL predicate that selects the holdout fold. A null ``doc_id`` is never held out."""
    return f"coalesce(crc32(string(doc_id)) % {num_folds} = 0, false)"
