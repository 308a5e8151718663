"""Key lookups return exactly the matching rows and skip files with no matches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.operators.frames import create_local_df
from footfall.operators.lookups import (
    MAX_ID_RANGES,
    build_id_range_filter,
    semi_join_batch,
    anti_join_batch,
)
from footfall.sources.layer import Layer
from tests.support import assert_same_rows, collect_sorted_rows

IDS = [None, -(2**63), -33, -1, 0, 1, 31, 32, 10**12, 2**63 - 1]


@pytest.mark.parametrize(
    "wanted", [[], [None], [0], IDS[::2], IDS[1::2], IDS[2:-2] * 2, IDS]
)
def test_semi_and_anti_joins_split_rows_by_batch_keys(spark, wanted):
    rows = [(key, kind) for key in IDS for kind in ("a", None)]
    stored_df = create_local_df(spark, rows, "id long, kind string")
    batch_df = create_local_df(spark, [(key, None) for key in wanted], stored_df.schema)
    expected = {(key, None) for key in wanted}
    assert_same_rows(
        semi_join_batch(stored_df, batch_df, ["id", "kind"]).collect(), expected
    )
    assert_same_rows(
        anti_join_batch(stored_df, batch_df, ["id", "kind"]).collect(),
        set(rows) - expected,
    )


def test_id_range_filter_limits_range_count_for_sparse_ids(spark):
    ids_df = spark.range(10_000).select(F.xxhash64("id").alias("id"))
    condition = build_id_range_filter(ids_df, "id")
    assert condition.count("BETWEEN") <= MAX_ID_RANGES + 1
    assert ids_df.filter(condition).count() == 10_000


def test_lookup_skips_files_between_requested_id_ranges(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    stored_df = layer.upsert("t", spark.range(0, 30_000, numPartitions=3), ["id"])
    changes_df = layer.upsert("t", spark.range(12_000, 18_000, numPartitions=1), ["id"])
    # Deliberately corrupt the files holding mid-range IDs so that reading them would fail.
    for file in (sorted(stored_df.inputFiles())[1], *changes_df.inputFiles()):
        path = Path(file.removeprefix("file://"))
        content = path.read_bytes()
        path.write_bytes(content[:4] + bytes(1_000) + content[1_004:])

    batch_df = create_local_df(
        spark, [(5,), (29_000,), (29_990,), (31_000,)], "id long"
    )
    assert collect_sorted_rows(layer.look_up("t", batch_df, ["id"])) == [
        (5,),
        (29_000,),
        (29_990,),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        layer.read("t").collect()
