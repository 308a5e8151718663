"""Helpers for building small test corpora. All texts, including toxic ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.frames import create_local_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä xé zo".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "str"},
    "pages": {"page_id": "int64", "url": "str", "html": "str"},
}

# Names that collide with the operators' intermediate columns, plus some that need quoting.
COLLIDING_COLUMNS = (
    "row node count key id size rank words lines start digest found a.b `q`".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünï 字 😀 joined too \x00nul",
    "x" * 70_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random vocabulary words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_table_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(corpus_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def cluster_by_jaccard(sets: dict) -> dict:
    """Return the connected components formed by all pairs with Jaccard similarity >= 0.8."""
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets.items(), 2)
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return brute_force_components(sets, edges)
