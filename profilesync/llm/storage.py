"""Intermediate tables of an operator, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profilesync.session import new_run_dir
from profilesync.sources import replace_table
from profilesync.sources.sinks import delete_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, so that later steps do not compute it again."""
    return replace_table(df, new_run_dir(df.sparkSession, label))


class Intermediate:
    """Tables that an operator stores for its own later steps and deletes when these are done."""

    def __init__(self):
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` as ``stored`` gives it. The shuffle files behind it are no longer needed and go.

        Spark deletes shuffle files once the driver's JVM has collected the plan that made
        them, which may take half an hour by itself.
        """
        path = new_run_dir(df.sparkSession, label)
        table = replace_table(df, path)
        self._tables.append((table, path))
        df.sparkSession._jvm.System.gc()
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete ``tables``, or all that are left."""
        gone = [(t, path) for t, path in self._tables if not tables or any(t is other for other in tables)]
        self._tables = [(t, path) for t, path in self._tables if all(path != other for _, other in gone)]
        for table, path in gone:
            delete_folder(table.sparkSession, path)
