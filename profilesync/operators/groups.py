"""Connected groups: who belongs together through links of any number of steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesync.session import new_run_dir
from profilesync.sources.sinks import delete_folder, replace_table


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes but those smallest ones.

    ``links`` has two columns of ids. Each round hangs every node's larger neighbours
    onto its smallest one, then its smaller ones, until nothing changes; chains shrink
    by a factor each time. A node with very many links is reduced before the shuffle.
    Each round is a table of its own, so a lost executor costs no earlier round; the
    table before it is deleted.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    before, last = None, None
    while True:
        path = new_run_dir(spark, "groups")
        edges = replace_table(edges, path)
        if last:
            delete_folder(spark, last)
        last = path
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = both.join(smallest, "node").where(F.col("component") > F.col("node")).select(
            F.col("component").alias("node"), F.least("low", "node").alias("component"))
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        edges = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("component").alias("node"), "low"))).alias("e")
        ).select("e.node", F.col("e.low").alias("component")).where(F.col("node") != F.col("component")).distinct()


def group_by_shared_values(rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Every ``key`` with ``group_id``, the smallest key it shares a value with through any chain, and ``group_size``.

    ``values`` names the kinds of value; a NULL value links nothing. All rows with one value
    are linked to the first of them, so a value that very many share costs one link each.
    """
    held = [rows.select(F.col(key).alias("node"), F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()]
    held = reduce(DataFrame.unionByName, held).where("value is not null")
    first = held.groupBy("kind", "value").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    groups = connected_groups(held.join(first, ["kind", "value"]).select("node", "first"))
    grouped = rows.select(key).join(groups, F.col(key) == F.col("node"), "left").select(
        key, F.coalesce("component", key).alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(key, "group_id", "group_size")
