"""Cutting attribute records into consecutive numbered batches.

Records get one fixed order that depends only on their text: by the MD5
digest of the record, then the record itself. Positions 1..n follow that
order without a single-partition sort:

1. Identical records are collapsed into one row with a multiplicity, so a
   pile of copies (even a third of all rows) is one row, combined map-side.
2. Each distinct record falls in a bucket given by the leading hex digits of
   its digest (declared non-NULL, so the optimizer does not push a NULL
   check on the bucket below the grouping, which would render every record
   twice). Buckets are contiguous ranges of the order and, because the
   digest is uniform over distinct records, evenly filled.
3. Bucket totals (at most ``16**digits`` rows) give each bucket's offset; the
   small offset table is broadcast. Within a bucket a running sum gives each
   record's first position.

A record of multiplicity ``m`` starting at position ``s`` covers positions
``s .. s+m-1``; it contributes to every batch that range overlaps, so a batch
never holds more than ``size`` records and never gathers an unbounded group.

With ``keys``, records of many runs are cut at once, each run as if it were alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DIGITS = 4


def check_batch_size(size: int) -> int:
    if not isinstance(size, int) or size < 1:
        raise ValueError(f"batch size must be an integer of at least 1, got {size!r}")
    return size


def record_positions(records: DataFrame, digits: int = DEFAULT_BUCKET_DIGITS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records with multiplicity ``m`` and first position ``start``.

    ``records`` needs a ``record`` text column; every row is one record.
    """
    distinct = records.groupBy(*keys, "record").agg(F.count(F.lit(1)).alias("m"))
    keyed = distinct.select(
        *keys, "record", "m",
        F.md5(F.col("record")).alias("digest"),
    ).withColumn("bucket", F.coalesce(F.substring("digest", 1, digits), F.lit("")))
    totals = keyed.groupBy(*keys, "bucket").agg(F.sum("m").alias("bucket_total"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "bucket", F.sum("bucket_total").over(before).alias("offset"),
    ).select(*keys, "bucket", F.coalesce("offset", F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys, "bucket").orderBy("digest", "record") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = keyed.withColumn("running", F.sum("m").over(within))
    placed = running.join(offsets if keys else F.broadcast(offsets), [*keys, "bucket"])
    return placed.select(
        *keys, "record", "m",
        (F.col("offset") + F.col("running") - F.col("m") + F.lit(1)).alias("start"),
    )


def batch_slices(positions: DataFrame, size: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(batch_no, pos, cnt, record)``: the part of each record range inside each batch."""
    size = check_batch_size(size)
    first = F.floor((F.col("start") - 1) / size) + 1
    last = F.floor((F.col("start") + F.col("m") - 2) / size) + 1
    exploded = positions.select(
        *keys, "record", "m", "start",
        F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("batch_no"),
    )
    lo = F.greatest(F.col("start"), (F.col("batch_no") - 1) * size + 1)
    hi = F.least(F.col("start") + F.col("m") - 1, F.col("batch_no") * size)
    return exploded.select(*keys, "batch_no", lo.alias("pos"), (hi - lo + 1).alias("cnt"), "record")


def assign_batches(records: DataFrame, size: int = 50) -> DataFrame:
    """``(batch_no, n_records)`` for consecutive batches of ``size`` records."""
    slices = batch_slices(record_positions(records), size)
    return slices.groupBy("batch_no").agg(F.sum("cnt").cast("long").alias("n_records"))


def batch_records(records: DataFrame, size: int = 50, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(batch_no, n_records, records)``: the records of each batch as an array, in batch order."""
    slices = batch_slices(record_positions(records, keys=keys), size, keys)
    grouped = slices.groupBy(*keys, "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "cnt", "record"))).alias("items"),
        F.sum("cnt").cast("long").alias("n_records"),
    )
    texts = F.flatten(F.transform("items", lambda x: F.array_repeat(x["record"], x["cnt"].cast("int"))))
    return grouped.select(*keys, "batch_no", "n_records", texts.alias("records"))


def request_body(records: Column) -> Column:
    """The request that sends an array of records."""
    return F.concat(F.lit('{"attributes":['), F.array_join(records, ","), F.lit("]}"))


def build_payloads(records: DataFrame, size: int = 50, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(batch_no, n_records, payload)``: one ``{"attributes":[...]}`` body per batch.

    The body lists the batch's records in batch order; each batch gathers at
    most ``size`` records.
    """
    return batch_records(records, size, keys).select(*keys, "batch_no", "n_records", request_body(F.col("records")).alias("payload"))
