"""Writing derived tables.

A derived table is a Parquet folder that a job rebuilds whole
(``replace_table``) or extends (``append_table``). Returning the table read
back from storage, rather than the lazy plan, cuts lineage: later steps and
retried tasks start from the stored files, not from a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild the table at ``path`` from ``df`` and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something was written at ``path``; storage errors are raised, not taken for a no."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_table(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table. Only for folders that the caller made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def latest_snapshot(spark: SparkSession, table: str) -> int:
    """Number of the last complete snapshot ``v=<n>`` below ``table``; 0 without one.

    Spark marks a complete write with a ``_SUCCESS`` file, so one that stopped part way does not count.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName()[2:]) for f in found), default=0)


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next snapshot below ``table``, which becomes the current one when complete."""
    return replace_table(df, f"{table}/v={latest_snapshot(df.sparkSession, table) + 1}")


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The current snapshot below ``table``, if there is one."""
    number = latest_snapshot(spark, table)
    return spark.read.parquet(f"{table}/v={number}") if number else None
