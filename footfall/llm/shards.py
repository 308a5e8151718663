"""Shuffle large numbers of small records, such as n-grams or band keys, in blocks.

Spark's per-row overhead far exceeds the size of these records, so each task runs a map-side combine
and emits a block's records for each shard as one row of packed arrays. A hot key adds only one
record per block to its shard, and the shard count scales with the input, so a shard fits in a task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import find_runs

Columns = Sequence[np.ndarray]

SHARD_RECORDS = 750_000
BLOCK_RECORDS = 750_000
# Shards are hash-partitioned across tasks, so use several per task to balance the load.
SHARDS_PER_TASK = 4


def combine_and_reduce(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterable[Columns]],
    combine: Callable[..., tuple[np.ndarray, Columns]],
    reduce: Callable[..., dict[str, np.ndarray]],
    *,
    types: Sequence[type],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Map rows to records, combine and shuffle them by hash, and reduce each shard to rows.

    ``extract_records`` yields column arrays. ``combine`` takes a block of them and returns a 64-bit
    partition hash per combined record, plus columns of the given ``types``. ``reduce`` takes those
    columns for a whole shard and returns the columns of ``schema``. ``expected_records`` only
    affects the number of shards.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        SHARDS_PER_TASK * num_partitions, expected_records // SHARD_RECORDS
    )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(
            chunk for batch in batches for chunk in extract_records(batch)
        ):
            partition_hashes, columns = combine(*block)
            shard_ids = ((partition_hashes >> 32) * np.uint64(num_shards) >> 32).astype(
                np.int32
            )
            # Downcast because NumPy sorts one- and two-byte integers in linear time.
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            columns = [
                column[order].astype(dtype, copy=False)
                for column, dtype in zip(columns, types)
            ]
            starts, lengths = find_runs(shard_ids[order])
            packed = [
                [c[start : start + n].tobytes() for c in columns]
                for start, n in zip(starts, lengths)
            ]
            packed = pa.array(packed, pa.list_(pa.binary()))
            yield pa.record_batch(
                {"shard": shard_ids[order[starts]], "columns": packed}
            )

    def reduce_shard(shard: pa.Table) -> pa.Table:
        column_chunks = zip(*shard["columns"].to_pylist())
        return pa.table(
            reduce(
                *(
                    np.frombuffer(b"".join(chunks), dtype)
                    for chunks, dtype in zip(column_chunks, types)
                )
            )
        )

    combined = df.mapInArrow(combine_partition, "shard int, columns array<binary>")
    return combined.groupBy("shard").applyInArrow(reduce_shard, schema)


def _iter_blocks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= BLOCK_RECORDS:
            block, buffer, num_records = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield block
    if num_records:
        yield [np.concatenate(column) for column in zip(*buffer)]
