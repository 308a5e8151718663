"""Read the raw and landing tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.layer import Layer
from footfall.sources.schemas import LANDING, LANDING_SCHEMA, RawTable


class RawTables:
    """Reader for raw tables in a layer published by a load job, or at ``<table>.parquet`` paths.

    All tables read through one instance come from the same release.
    """

    def __init__(self, spark: SparkSession, location: str, release: int | None = None):
        self.layer = Layer(spark, location, release)
        self._location = location
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: RawTable) -> DataFrame:
        return self.read(table.name, table.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table by name. The DataFrame is memoized, so its files are listed only once."""
        if name not in self._opened:
            if self.layer.release:
                df = self.layer.read(name)
            else:
                path = f"{self._location}/{name}.parquet"
                df = self.layer.spark.read.schema(schema).parquet(path)
            self._opened[name] = df
        return self._opened[name]


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read the landing table, which holds the lines of all uploaded files."""
    return RawTables(spark, location).read(LANDING, LANDING_SCHEMA)
