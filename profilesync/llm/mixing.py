"""Mixing sources to target weights by hash-threshold histograms.

Every source has a target number of words. Whole copies of a source are taken
as often as they fit its target. For the rest, each document has a fixed random
rank (a hash of its id), and the documents below a threshold are taken once
more. To find the threshold, words are summed by source and rank bucket; all
buckets that fit are taken, and only the one on the boundary is looked at more
closely. No rows are sorted or sampled, and a rerun gives the same mix.

One long document on the boundary could leave a gap. More rounds fill it
from the documents that fit into what is left.

NULL texts have no words. A NULL source is a source of its own, the last one.
Rows that repeat a ``doc_id`` are taken or left together. An empty table gives
an empty mix. There is one row per source in the tables that steer the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesync.llm.storage import stored
from profilesync.llm.words import count_words

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
ROUNDS = 4
#: Ranks have 62 bits; each step cuts the open interval into buckets of 2 to the power of this.
BUCKET_BITS = (50, 38, 0)
RANK_BITS = 62


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source its words and its target.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the words of all sources. A target stops at ``MOST_COPIES`` times its
    source's words and the excess goes to the others by weight: the targets are
    ``level * weight`` up to that limit, for the one level that uses up all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * MOST_COPIES
    first_full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = first_full.rowsBetween(Window.unboundedPreceding, -1)
    onward = first_full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    # The first level that its own source can take; those before it are full.
    level = F.min_by("level", F.when(fits.isNotNull(), limit / F.col("weight"))).over(everything)
    target = F.least(limit.cast("double"), level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _taken_again(rank: Column, size: Column) -> Column:
    return F.exists("cuts", lambda c: (rank < c["below"]) & (size <= c["most"]))


def _of_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their source; NULL is a source too."""
    named = by_source.withColumnRenamed("source", "same_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("same_source")), how).drop("same_source")


def _narrow(sizes: DataFrame, sources: DataFrame, width: int, bucket_bits: int) -> DataFrame:
    """Take all buckets that fit what is left of each source; the interval shrinks to the first that doesn't."""
    open_rows = _of_source(sizes, sources.select("source", "below", "left", "most", "cuts")).where(
        (F.col("rank") >= F.col("below")) & (F.col("rank") - F.col("below") < 2**width)
        & (F.col("size") <= F.col("most")) & ~_taken_again(F.col("rank"), F.col("size")))
    bucket = F.shiftright(F.col("rank") - F.col("below"), bucket_bits)
    sums = open_rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    found = sums.withColumn("running", running).groupBy("source").agg(
        F.min(F.when(F.col("running") > F.col("left"), F.col("bucket"))).alias("boundary"),
        F.max(F.when(F.col("running") <= F.col("left"), F.col("running"))).alias("used"))
    end = F.coalesce(F.col("boundary"), F.lit(2 ** (width - bucket_bits)))
    return _of_source(sources, found, "left").withColumns({
        "below": F.col("below") + F.shiftleft(end, bucket_bits),
        "left": F.col("left") - F.coalesce(F.col("used"), F.lit(0))}).drop("boundary", "used")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (its words), ``source_size`` and ``target`` (of
    its source, in words), ``copies`` (0 to 3) and ``taken`` (``size * copies``).
    """
    return with_copies(documents, weights).select("doc_id", "size", "source_size", "target", "copies", "taken")


def with_copies(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Every row of ``documents`` with the columns of ``mix_sources``, which replace its own of the same name."""
    rank = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - RANK_BITS)
    size = count_words(F.col("text")).alias("size")
    sizes = stored(documents.select("source", size, rank.alias("rank")), "mix-sizes")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = source_targets(sizes, weights).withColumn("whole", whole)
    cut = F.struct(F.col("below").alias("below"), F.col("most").alias("most"))
    sources = sources.withColumns({
        "left": F.col("target") - F.col("whole") * F.col("source_size"),
        "cuts": F.array().cast("array<struct<below: bigint, most: double>>")})
    for _ in range(ROUNDS):
        sources = sources.withColumns({"below": F.lit(0).cast("long"), "most": F.col("left")})
        width = RANK_BITS
        for bucket_bits in BUCKET_BITS:
            sources = stored(_narrow(sizes, sources, width, bucket_bits), "mix-sources")
            width = bucket_bits
        sources = sources.withColumn("cuts", F.concat("cuts", F.array(cut)))
    copies = (F.col("whole") + _taken_again(F.col("rank"), F.col("size")).cast("long")).alias("copies")
    rows = documents.select(F.struct("*").alias("row"), "source", size, rank.alias("rank"))
    chosen = _of_source(rows, sources).select("row", "size", "source_size", "target", copies)
    added = ("size", "source_size", "target", "copies", "taken")
    return chosen.withColumn("taken", F.col("size") * F.col("copies")).select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c not in added], *added)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """``mix_sources`` over all ``documents`` below ``root``."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
