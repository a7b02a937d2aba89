"""Reading the source tables of a profile sync with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from profilesync.sources.schemas import SCHEMAS


class SourceTables:
    """The input tables of one sync, read lazily with declared schemas.

    ``root`` is a folder holding ``<name>.parquet`` for each table; ``paths``
    overrides single tables (any Parquet path or URI Spark can read).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 paths: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise KeyError(f"no path for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame; each table is listed once per instance."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Let ``table`` stand in for a source, such as some of its rows."""
        self._frames[name] = table

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and not name.startswith("_"):
            return self.read(name)
        raise AttributeError(name)
