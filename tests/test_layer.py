"""Table changes are published atomically, and updates rewrite only the necessary files."""

import random
from pathlib import Path

import pytest

from footfall.operators.frames import create_local_df
from footfall.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    staged,
)
from footfall.sources import layer as layer_module
from footfall.sources.layer import Layer
from tests.support import collect_sorted_rows


def test_writes_are_not_visible_before_publish(spark, tmp_path):
    writer = Layer(spark, tmp_path)
    writer.replace_all({"a": spark.range(2), "b": spark.range(3)})
    assert Layer(spark, tmp_path).tables == []
    writer.publish(made_by="test")

    reader = Layer(spark, tmp_path)
    writer.replace("a", spark.range(5))
    writer.append("b", spark.range(1))
    assert Layer(spark, tmp_path).read("a").count() == 2
    writer.publish()

    assert reader.notes == {"made_by": "test"}
    assert [reader.read(name).count() for name in "ab"] == [2, 3]
    assert [Layer(spark, tmp_path).read(name).count() for name in "ab"] == [5, 4]


def test_conflicting_publish_is_rejected(spark, tmp_path):
    first = Layer(spark, tmp_path)
    second = Layer(spark, tmp_path)
    first.publish(by="first")
    with pytest.raises(FileExistsError):
        second.publish(by="second")
    assert Layer(spark, tmp_path).notes == {"by": "first"}


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    layer.replace("a", spark.range(2))
    (old_folder,) = (tmp_path / "a").iterdir()
    layer.replace("a", spark.range(3))
    layer.publish()
    assert [Path(folder) for folder in layer.unused_folders()] == [old_folder]
    assert old_folder.exists()


@pytest.mark.parametrize("untouched_rows", [0, 20_000])
def test_upserts_match_reference_dict(spark, tmp_path, monkeypatch, untouched_rows):
    monkeypatch.setattr(layer_module, "MAX_SMALL_FOLDERS", 3)
    rng = random.Random(3)
    expected = {key: key for key in range(100, 100 + untouched_rows)}
    layer = Layer(spark, tmp_path)
    layer.replace(
        "t",
        create_local_df(spark, expected.items(), "key long, value long").coalesce(1),
    )
    initial_files = set(layer.read("t").inputFiles())

    for step in range(7):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *range(5)], 3)
        ]
        changes_df = create_local_df(
            spark, changes, "key long, value long, gone boolean"
        )
        layer.upsert("t", changes_df, ["key"], remove="gone")
        layer.publish()
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        layer = Layer(spark, tmp_path)
        actual = layer.read("t").collect()
        assert len(actual) == len(expected) and dict(actual) == expected
        upserted = {key: value for key, value, is_deleted in changes if not is_deleted}
        assert dict(layer.look_up("t", changes_df, ["key"]).collect()) == upserted

    assert initial_files.issubset(layer.read("t").inputFiles()) == bool(untouched_rows)


def test_only_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_SMALL_FOLDERS", 3)
    monkeypatch.setattr(layer_module, "SMALL_FOLDER_BYTES", 20_000)
    layer = Layer(spark, tmp_path)
    large_append_files = layer.append("t", spark.range(-50_000, 0)).inputFiles()
    for step in range(7):
        assert collect_sorted_rows(layer.append("t", spark.range(step, step + 1))) == [
            (step,)
        ]
    files = layer.read("t").inputFiles()
    assert collect_sorted_rows(layer.read("t").filter("id >= -1")) == [
        (n,) for n in range(-1, 7)
    ]
    assert set(large_append_files) < set(files)
    assert len({Path(file).parent for file in files}) == 2


def test_partition_overwrite_preserves_other_partition_files(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    partition_expr = "string(id DIV 10)"
    layer.replace_parts("t", spark.range(30), partition_expr)
    unchanged_files = layer.read_parts("t", ["0"]).inputFiles()
    layer.replace_parts("t", spark.range(25, 27), partition_expr, ["1", "2"])
    assert collect_sorted_rows(layer.read("t")) == [(n,) for n in [*range(10), 25, 26]]
    assert set(unchanged_files) < set(layer.read("t").inputFiles())


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(shared_folder)


def test_staged_cleans_up_only_its_own_files_on_error(spark):
    materialized_df = materialize(spark.range(2), "kept")
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(map(Path.exists, files))
        raise ZeroDivisionError
    assert not any(map(Path.exists, files))
    assert materialized_df.count() == 2


def test_upsert_rejects_inconsistent_merge_key(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    df = spark.range(1).selectExpr("id", "id AS place")
    layer.replace("views", df)
    layer.upsert("views", df, ["id"])
    with pytest.raises(ValueError, match="by the key"):
        layer.upsert("views", df, ["place"])
