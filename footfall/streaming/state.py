"""Streaming state kept between batches: seen ids for deduplication, and running totals.

Both are tables in the stream's layer, published atomically with its results. Spark's state store
is a poor fit for state that never expires: every restart or lost executor would reload the full
history, and streaming ``dropDuplicates`` sends all duplicates of a row to one task. Here duplicates
are dropped before the shuffle, and a batch reads only the stored id ranges that cover its own ids.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.lookups import get_new_records
from footfall.scratch import staged
from footfall.sources.layer import Layer


def insert_new_records(
    layer: Layer, name: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append one row for each key not already in the table, and return the inserted rows.

    The first key column must be an id or another number that increases over time. Key columns must
    not be null.
    """
    return layer.append(name, _filter_new_rows(layer, name, rows, key))


@contextmanager
def first_sightings(
    layer: Layer, name: str, rows: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the new rows like ``insert_new_records``, but store only their keys.

    The yielded DataFrame is valid only inside the ``with`` block.
    """
    with staged(_filter_new_rows(layer, name, rows, key)) as new_rows:
        layer.append(name, new_rows.select(*key).sortWithinPartitions(key[0]))
        yield new_rows


def upsert_totals(
    layer: Layer,
    name: str,
    increments: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Merge increments into the table's running totals by key, and return the upserted rows.

    Stored totals are re-aggregated with the increments, so ``aggregates`` must give the same result
    on their own output, as ``sum``, ``min`` and ``max`` do, and preserve the input column names.
    """
    if name in layer.tables:
        increments = increments.unionByName(
            layer.look_up(name, increments, key).selectExpr(*increments.columns)
        )
    return layer.upsert(
        name, increments.groupBy(*key).agg(*named_columns(**aggregates)), key
    )


def _filter_new_rows(
    layer: Layer, name: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    if name in layer.tables:
        return get_new_records(
            rows, layer.look_up(name, rows, key), key
        ).sortWithinPartitions(key[0])
    return rows.dropDuplicates(list(key)).sortWithinPartitions(key[0])
