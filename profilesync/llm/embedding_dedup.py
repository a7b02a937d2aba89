"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Vectors are scaled to length one. Each of several hash tables projects them on random
directions and cuts each value into steps of ``STEP``; vectors that agree in all steps
share a bucket. The more vectors there are, the more directions a table has, so that a
vector meets ``UNRELATED`` unrelated ones in a table on average, however many there
are. The number of tables follows from that: vectors at cosine 0.95 share a bucket in
one of them with probability ``RECALL``, closer ones more often. Buckets are compared as
blocks of matrices in double precision, and a pair found in several tables counts
in the first. Large buckets are cut into blocks, whose pairs go to different tasks.
What leaves a task is one row per vector (its links and its group there), not pairs.

Equal vectors are compared once and counted as many times as they occur. Vectors
that are NULL or zero, or hold NULL or non-finite components, link with nothing, as
do vectors of different length and rows without an id, whose component is NULL. Rows
that share an id but not the vector count their own links and have one component. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.llm.arrow import Batches
from profilesync.llm.storage import stored
from profilesync.operators.groups import connected_groups

LEAST_COSINE = 0.95
RECALL, UNRELATED, STEP = 0.95, 0.02, 2.0
BLOCK_ROWS = 1000
SEED = 7


def same_step_chance(cosine: float) -> float:
    """Probability that two unit vectors at ``cosine`` fall into the same step of one projection."""
    apart = math.sqrt(2 - 2 * cosine) / STEP
    return math.erf(1 / apart / math.sqrt(2)) - apart * math.sqrt(2 / math.pi) * (1 - math.exp(-1 / apart**2 / 2))


def hash_sizes(vectors: int) -> tuple[int, int]:
    """Hash tables and projections in each, for a number of different vectors."""
    projections = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(same_step_chance(0))))
    tables = math.ceil(math.log(1 - RECALL) / math.log1p(-same_step_chance(LEAST_COSINE) ** projections))
    return tables, projections


@lru_cache(4)
def _directions(size: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions and offsets for vectors of ``size`` components, and factors that mix steps into a code."""
    random = np.random.default_rng([SEED, size])
    count = tables * projections
    return (random.standard_normal((size, count)), random.uniform(0, STEP, count),
            random.integers(1, 2**62, projections, np.int64) * 2 + 1)


def _unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash(tables: int, projections: int, batches: Batches) -> Batches:
    """The vectors' bucket in every table."""
    for batch in batches:
        sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            directions, offsets, factors = _directions(int(size), tables, projections)
            steps = np.floor((_unit_rows(part["embedding"], size) @ directions + offsets) / STEP).astype(np.int64)
            codes = (steps.reshape(-1, tables, projections) * factors).sum(axis=2) + size
            ends = pa.array(np.arange(0, codes.size + 1, tables), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "vector": part["vector"], "codes": pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))})


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] >= 0:
            continue
        front = np.array([start])
        while len(front):
            group[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
    return group


def _compare(batches: Batches) -> Batches:
    """Links among the rows of each bucket (or pair of its blocks) in a partition."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    keys = np.stack([rows[c].to_numpy() for c in ("table", "code", "low", "high")])
    order = np.lexsort(keys[::-1])
    cuts = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
    ids, keys_of, copies, blocks = (rows[c].to_numpy() for c in ("vec_id", "vector", "copies", "block"))
    codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors = rows["embedding"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    found = []
    for own in np.split(order, cuts):
        if len(own) < 2 or len(set(sizes[own])) > 1:
            continue
        own = own[np.argsort(ids[own])]
        unit = _unit_rows(vectors.take(pa.array(own)), sizes[own[0]])
        table, low, high = keys[0][own[0]], keys[2][own[0]], keys[3][own[0]]
        linked = unit @ unit.T >= LEAST_COSINE
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= blocks[own][:, None] != blocks[own][None, :]
        links = np.zeros(len(own), np.int64)
        for i in np.flatnonzero(linked.any(axis=1)):
            others = own[linked[i]]
            new = (codes[others] == codes[own[i]]).argmax(axis=1) == table
            links[i] = copies[others][new].sum()
        hit = linked.any(axis=1)
        found.append((keys_of[own][hit], ids[own][hit], links[hit], ids[own][_local_groups(linked)][hit]))
    if found:
        yield pa.RecordBatch.from_pydict({name: pa.array(np.concatenate(parts)) for name, parts in zip(("vector", "vec_id", "links", "near"), zip(*found))})


def link_near_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row ``vec_id``, ``n_links``, ``component_id`` (smallest id reached) and ``kept`` (it is its own component)."""
    embeddings = embeddings.select(F.col("vec_id").cast("long"), F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(embeddings.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("vector", F.xxhash64("embedding")), "vectors")
    tables, projections = hash_sizes(distinct.count())
    codes = stored(distinct.select("vector", "embedding").mapInArrow(
        lambda batches: _hash(tables, projections, batches), "vector long, codes array<long>"), "vector-codes")
    places = codes.select("vector", F.posexplode("codes").alias("table", "code"))
    crowded = places.groupBy("table", "code").agg(F.count("*").alias("n")).where("n > 1").select(
        "table", "code", F.ceil(F.col("n") / BLOCK_ROWS).alias("parts"))
    places = places.join(crowded, ["table", "code"]).withColumn("block", F.pmod(F.xxhash64("vector"), F.col("parts")))
    places = places.select("vector", "table", "code", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
    places = places.select("vector", "table", "code", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    rows = places.join(distinct, "vector").join(codes, "vector").repartition("table", "code", "low", "high")
    found = stored(rows.mapInArrow(_compare, "vector long, vec_id long, links long, near long"), "vector-links")
    groups = connected_groups(found.select("vec_id", "near")).withColumnRenamed("node", "first")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    of_first = distinct.select("embedding", "vector", "copies", F.col("vec_id").alias("first")).join(
        links, "vector", "left").join(groups, "first", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "vec_id")
    return embeddings.join(of_first, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``link_near_vectors`` over all ``embeddings`` below ``root``."""
    return link_near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
