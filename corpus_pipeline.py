"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory, from which it reads any other
tables it needs. The cheap quality filter runs first, and document deduplication runs on the lines
that will actually be used for training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.lines import drop_duplicate_lines
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality_rules import drop_rejected, learn_quality_rules
from footfall.llm.queries import build_packing_plan, read_table
from footfall.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by the rules learned from ``labels``."""
    return drop_rejected(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of similar lines and drop documents left with no words."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
