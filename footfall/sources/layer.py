"""A set of Parquet tables that are published together in one atomic commit.

Spark's overwrite mode deletes a table before writing the new one, so a concurrent read or a failed
job can expose a partial table. Here every write goes to a new folder, and a small release manifest,
written last, lists the folders that make up each table::

    <location>/_releases/0000000002.json
    <location>/<table>/<random name>/part-*.parquet

Published data is never deleted: readers of an older release keep working, and ``unused_folders``
lists what a retention job may remove. A layer supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from footfall.operators.changes import (
    apply_changes,
    to_change_set,
    get_change_schema,
    get_latest_changes,
)
from footfall.operators.frames import create_local_df
from footfall.operators.lookups import build_id_range_filter, semi_join_batch
from footfall.session import run_concurrently
from footfall.sources import views
from footfall.sources.folder import Folder

log = logging.getLogger(__name__)

RELEASES_DIR = "_releases"

# This many consecutive small folders, of appended rows or change sets, are compacted into one.
MAX_SMALL_FOLDERS = 16
SMALL_FOLDER_BYTES = 2**30

# A table is rewritten once its change sets reach this fraction of its base size.
COMPACTION_THRESHOLD = 0.25

# Compression codec for jobs that store multiple copies of the full history.
COMPACT_CODEC = "zstd"


@dataclass
class _TableManifest:
    """A table's schema, base data folders, and the keyed change sets that are merged on read."""

    columns: dict
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    change_folders: list[str] = field(default_factory=list)
    last_change: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Layer:
    """A snapshot of the latest or a given release at a location, plus this instance's writes.

    Writes are visible to ``read`` immediately, so a job can validate them. Other readers see them
    after ``publish``. ``codec`` sets the output compression and defaults to the session's setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        release: int | None = None,
        codec: str | None = None,
    ):
        self.spark = spark
        self._codec = codec
        self._folder = Folder(spark, location)
        release = self._latest_release() if release is None else release
        manifest = (
            json.loads(self._folder.read_text(_get_release_path(release)))
            if release
            else {}
        )
        self.release: int = manifest.get("release", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _TableManifest(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def uri(self) -> str:
        """The fully qualified URI of the layer."""
        return self._folder.uri

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    def read(
        self,
        name: str,
        where: str | None = None,
        apply: Callable[..., DataFrame] = apply_changes,
    ) -> DataFrame:
        """Return a table's current rows, using ``apply`` to merge in its change sets.

        Unlike a downstream filter, ``where`` also prunes the change sets. If it references a column
        that upserts modify, superseded rows that match it may also be returned.
        """
        if name not in self._tables:
            raise KeyError(f"No table {name} at {self._folder.location}")
        table = self._tables[name]
        base_df = self._scan(table.folders, table.schema, where)
        if not table.change_folders:
            return base_df
        changes_df = self._scan(
            table.change_folders, get_change_schema(table.schema), where
        )
        return apply(base_df, changes_df, table.key, len(table.change_folders))

    def read_since(self, name: str, baseline: "Layer") -> DataFrame:
        """Return a table's current rows that were written after the ``baseline`` release."""
        table = self._tables[name]
        baseline_table = baseline._tables.get(name, _TableManifest({}))
        old_folders = {*baseline_table.folders, *baseline_table.change_folders}
        base_df = self._scan(
            [folder for folder in table.folders if folder not in old_folders],
            table.schema,
        )
        if not (
            change_folders := [
                folder for folder in table.change_folders if folder not in old_folders
            ]
        ):
            return base_df
        return apply_changes(
            base_df,
            self._scan(change_folders, get_change_schema(table.schema)),
            table.key,
            len(change_folders),
        )

    def register_views(self, prefix: str = "") -> None:
        """Register each table, as published in this release, as a SQL view in the session.

        The views are refreshed whenever the same session publishes a release at this location.
        """
        published = Layer(self.spark, self.uri, self.release)
        tables = {name: published.read(name) for name in published.tables}
        views.show(self.spark, self.uri, tables, prefix)

    def look_up(self, name: str, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose key is in the batch. A leading id in the key enables range pruning."""
        has_leading_id = batch_df.schema[key[0]].dataType == LongType()
        candidates_df = self.read(
            name, build_id_range_filter(batch_df, key[0]) if has_leading_id else None
        )
        return semi_join_batch(candidates_df, batch_df, key)

    def publish(self, **notes: object) -> None:
        """Commit all writes atomically. Metadata in ``notes`` carries over until overwritten."""
        release = self.release + 1
        notes = self.notes | notes
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest_json = json.dumps(
            {"release": release, "notes": notes, "tables": tables}
        )
        self._folder.create_text(_get_release_path(release), manifest_json)
        self.release, self.notes = release, notes
        views.refresh(self.spark, self.uri, self.read)
        log.info("Published release %d of %s", release, self._folder.location)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, _TableManifest(schema.jsonValue()))

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with the given rows."""
        folder = self._write(name, rows, partition_by)
        self._tables[name] = _TableManifest(rows.schema.jsonValue(), [folder])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return the written rows."""
        self.declare(name, rows.schema)
        table = self._tables[name]
        folder = self._write(name, rows)
        table.folders.append(folder)
        self._fold_small_folders(name, table.folders, table.schema)
        return self._scan([folder], rows.schema)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], remove: str | None = None
    ) -> DataFrame:
        """Upsert rows by key and return the written rows.

        The cost scales with the input size, not the table size. Rows must be unique by key.
        Rows that match the ``remove`` condition are treated as deletes and are not returned.
        Columns outside an existing table's schema are returned but not added to the table.
        """
        self.declare(name, rows.schema)
        table = self._tables[name]
        if table.change_folders and table.key != list(key):
            raise ValueError(
                f"Another job keeps {name} current, by the key {table.key}"
            )
        is_upsert = f"NOT ({remove or 'false'})"
        if not table.folders:
            table.folders.append(self._write(name, rows.filter(is_upsert)))
            return self._scan(table.folders, rows.schema)

        folder = self._write(name, to_change_set(rows, table.last_change + 1, remove))
        written_df = self._scan([folder], rows.schema)
        if not written_df.isEmpty():
            table.key = list(key)
            table.last_change += 1
            table.change_folders.append(folder)
            if self._is_due_for_rewrite(table):
                # Sort by key so that lookups of recent ids can skip older files.
                self.replace(name, self.read(name).orderBy(table.key))
            else:
                schema = get_change_schema(table.schema)
                self._fold_small_folders(name, table.change_folders, schema, key)
        return written_df.filter(is_upsert)

    def is_in_parts(self, name: str) -> bool:
        """Return whether all of a table's rows are in partitions written by ``replace_parts``."""
        table = self._tables[name]
        return (
            all(map(_parse_partition_label, table.folders)) and not table.change_folders
        )

    def read_parts(self, name: str, labels: Iterable[str]) -> DataFrame:
        """Read the given partitions written by ``replace_parts``, without opening other files."""
        table = self._tables[name]
        selected_labels = set(labels)
        folders = [
            folder
            for folder in table.folders
            if _parse_partition_label(folder) in selected_labels
        ]
        return self._scan(folders, table.schema)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        label: str,
        labels: Iterable[str] | None = None,
    ) -> None:
        """Drop the partitions in ``labels`` (all if None) and add rows partitioned by ``label``.

        ``label`` is a SQL expression whose values must contain only letters, digits and hyphens.
        The files of all other partitions are reused.
        """
        if labels is None:
            self._tables[name] = _TableManifest(rows.schema.jsonValue())
        table = self._tables[name]
        dropped_labels = set(labels or ())
        new_folder = self._write(name, rows.withColumn("part", F.expr(label)), ["part"])
        table.folders = [
            folder
            for folder in table.folders
            if _parse_partition_label(folder) not in dropped_labels
        ]
        table.folders += [
            f"{new_folder}/{partition}"
            for partition in self._folder.matches(f"{new_folder}/part=*")
        ]

    def unused_folders(self) -> list[str]:
        """List folders not referenced by this release: older versions and unpublished writes."""
        referenced_folders = {
            folder.partition("/part=")[0]
            for table in self._tables.values()
            for folder in table.folders + table.change_folders
        }
        return [
            self._folder.path(f"{name}/{write_id}")
            for name in self.tables
            for write_id in self._folder.matches(f"{name}/*")
            if f"{name}/{write_id}" not in referenced_folders
        ]

    def _latest_release(self) -> int:
        """Find the latest release by binary search, avoiding a listing. Numbering has no gaps."""
        low, high = 0, 1
        while self._folder.exists(_get_release_path(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            exists = self._folder.exists(_get_release_path(mid))
            low, high = (mid, high) if exists else (low, mid)
        return low

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        if partition_by:
            # Rebalance to avoid many small files per partition and to split skewed partitions.
            rows = rows.hint("rebalance", *map(F.col, partition_by))
        path = self._folder.path(folder)
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=self._codec
        )
        return folder

    def _scan(
        self, folders: list[str], schema: StructType, where: str | None = None
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*map(self._folder.path, folders))
        if where:
            df = df.filter(where)
        return df if df.columns == schema.names else df.select(schema.names)

    def _fold_small_folders(
        self, name: str, folders: list[str], schema: StructType, key: Sequence[str] = ()
    ) -> None:
        """Compact the last ``MAX_SMALL_FOLDERS`` folders into one if they are all small.

        A non-empty ``key`` indicates change sets, which are reduced to the latest change per key.
        """
        recent_folders = folders[-MAX_SMALL_FOLDERS:]
        is_small = (
            self._folder.size(folder) < SMALL_FOLDER_BYTES for folder in recent_folders
        )
        if len(recent_folders) == MAX_SMALL_FOLDERS and all(is_small):
            df = self._scan(recent_folders, schema)
            df = (
                get_latest_changes(df, key)
                if key
                else df.sortWithinPartitions(schema.names[0])
            )
            folders[-MAX_SMALL_FOLDERS:] = [self._write(name, df)]

    def _is_due_for_rewrite(self, table: _TableManifest) -> bool:
        if table.last_change % MAX_SMALL_FOLDERS:
            return False
        changed_bytes = sum(map(self._folder.size, table.change_folders))
        return changed_bytes >= COMPACTION_THRESHOLD * sum(
            map(self._folder.size, table.folders)
        )


def run_sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Register the tables published at a location as views and run a Spark SQL statement."""
    with views.VIEW_REGISTRY_LOCK:
        Layer(spark, location).register_views()
        return spark.sql(statement)


def _get_release_path(release: int) -> str:
    return f"{RELEASES_DIR}/{release:010d}.json"


def _parse_partition_label(folder: str) -> str:
    return folder.partition("/part=")[2]
