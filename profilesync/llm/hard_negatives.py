"""Hard negatives: rows of another label that are nearly as close to an anchor as a positive.

Each component ``x`` of a vector becomes the integer ``floor(256 * x)``, and two vectors
score their inner product. An anchor's positives are its ``POSITIVES`` best other rows of
the same label. For each of them, the ``NEGATIVES`` best rows of other labels are mined
that score at least half and at most 95 % as much; ties go to the smaller id.

Search. Anchors and rows are dealt into blocks, and each block of anchors meets each block
of rows. There the rows lie in buckets of similar length, longest first, with a sorted
list of the values of each coordinate (scaled to length one). The score still needed, by
the best found so far, sets a least cosine in a bucket. It leaves a range of values for
each of the anchor's ``FOCUS`` largest coordinates. Only rows in all these ranges are
scored, exactly. A bucket of too short rows is passed over.

Copies of one vector with the same label are searched once; of these rows only the first
``POSITIVES + 1`` can be among the best. Rows without label or vector, or with a NULL or
non-finite component, take no part, nor do those without id. Repeated rows count once.
Vectors of different size are not compared. Scores are exact up to 2**53. A positive with
a score below zero has no negatives. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilesync.llm.storage import stored

POSITIVES, NEGATIVES = 5, 3
FOCUS = 5
#: Vector components in a block of anchors or rows; 16,000 vectors of size 64.
BLOCK_COMPONENTS = 1_024_000
#: Rows of a bucket, and how much shorter than the longest they may be.
BUCKET_ROWS, BUCKET_LENGTHS = 20_000, 0.9
#: Rows scored first to learn which score is needed.
FIRST_ROWS = 200
FOUND = "query long, given long, vec_id long, score long"


class Buckets:
    """Vectors in buckets by length, with sorted coordinate lists."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        by_length, self.parts, start = np.argsort(-lengths, kind="stable"), [], 0
        while start < len(by_length):
            longest = lengths[by_length[start]]
            end = start + np.searchsorted(-lengths[by_length[start:start + BUCKET_ROWS]], -BUCKET_LENGTHS * longest, "right")
            rows = by_length[start:end]
            unit = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
            order = np.argsort(unit, axis=0)
            self.parts.append((longest, rows, unit, order, np.take_along_axis(unit, order, axis=0)))
            start = end

    def scored(self, vector: np.ndarray, least) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and their scores, bucket by bucket; of scores of ``least()`` or more none is missing."""
        length = np.linalg.norm(vector)
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        angles = np.arccos(np.clip(vector[focus] / max(length, 1e-300), -1, 1))
        for longest, rows, unit, order, values in self.parts:
            needed = least()
            if needed > 0:
                cosine = needed / max(length * longest, 1e-300) - 1e-9
                if cosine > 1:
                    continue
                widest = np.arccos(cosine)
                low, high = np.cos(np.minimum(np.pi, angles + widest)) - 1e-9, np.cos(np.maximum(0, angles - widest)) + 1e-9
                spans = [(np.searchsorted(values[:, f], a), np.searchsorted(values[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
                first = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
                found = order[slice(*spans[first]), focus[first]]
                for i in range(len(focus)):
                    if i != first:
                        value = unit[found, focus[i]]
                        found = found[(value >= low[i]) & (value <= high[i])]
                rows = rows[found]
            yield rows, self.vectors[rows] @ vector


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest scores, ties by id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))][:count]
    return np.lexsort((ids, -scores))


def _by_size(table: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
    parts = {int(size): table.filter(pa.array(sizes == size)) for size in np.unique(sizes)}
    return {size: (part, np.concatenate([c.flatten().to_numpy() for c in part["vector"].chunks]).astype(np.float64).reshape(-1, size))
            for size, part in parts.items() if size}


def _positives(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of a block with the label of each anchor, from a score of zero on."""
    found = []
    probes = _by_size(rows)
    for size, (own, vectors) in _by_size(queries).items():
        if size not in probes:
            continue
        part, matrix = probes[size]
        labels, own_labels, all_ids = part["label"].to_numpy(), own["label"].to_numpy(), part["vec_id"].to_numpy()
        for label in np.intersect1d(labels, own_labels):
            chosen = labels == label
            ids, index = all_ids[chosen], Buckets(matrix[chosen])
            for at in np.flatnonzero(own_labels == label):
                best = np.sort(index.vectors[:FIRST_ROWS] @ vectors[at])[::-1]
                needed = [max(0, best[POSITIVES]) if len(best) > POSITIVES else 0]
                kept, scores = np.empty(0, np.int64), np.empty(0)
                for places, values in index.scored(vectors[at], lambda: needed[0]):
                    kept, scores = np.append(kept, ids[places[values >= 0]]), np.append(scores, values[values >= 0])
                    top = _best(kept, scores, POSITIVES + 1)
                    kept, scores = kept[top], scores[top]
                    if len(top) > POSITIVES:
                        needed[0] = max(needed[0], scores[-1])
                found.append((np.full(len(kept), own["query"][int(at)].as_py()), np.zeros(len(kept)), kept, scores))
    return _table(found)


def _negatives(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of a block for each positive score of each anchor, among other labels."""
    found = []
    probes = _by_size(rows)
    for size, (own, vectors) in _by_size(queries).items():
        if size not in probes:
            continue
        part, matrix = probes[size]
        labels, ids, index = part["label"].to_numpy(), part["vec_id"].to_numpy(), Buckets(matrix)
        for query, label, given, vector in zip(own["query"].to_pylist(), own["label"].to_pylist(), own["scores"].to_pylist(), vectors):
            parts = [(places[labels[places] != label], values[labels[places] != label])
                     for places, values in index.scored(vector, lambda: min(given) / 2)]
            places, values = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64), np.empty(0))
            for score in given:
                near = np.flatnonzero((100 * values >= 50 * score) & (100 * values <= 95 * score))
                near = near[_best(ids[places[near]], values[near], NEGATIVES)]
                found.append((np.full(len(near), query), np.full(len(near), score), ids[places[near]], values[near]))
    return _table(found)


def _table(found: list) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
    return pa.table(dict(zip(("query", "given", "vec_id", "score"), columns)))


def _top(found: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _in_blocks(table: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``table`` with a column ``block``, and the number of blocks."""
    size = table.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_COMPONENTS))
    return table.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks


def _searched(queries: DataFrame, rows: DataFrame, search) -> DataFrame:
    """``search`` over each block of queries with each block of rows."""
    queries, query_blocks = _in_blocks(queries, "query")
    rows, row_blocks = _in_blocks(rows, "vec_id")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumnRenamed("block", "own").withColumn("block", each(row_blocks))
    right = rows.withColumn("own", each(query_blocks))
    return left.groupBy("own", "block").cogroup(right.groupBy("own", "block")).applyInArrow(search, FOUND)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Per anchor and positive up to ``NEGATIVES`` rows, best first.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = stored(embeddings.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"),
                                                  is_anchor.alias("is_anchor")).distinct(), "negatives-rows")
    anchors = rows.where("is_anchor")
    queries = stored(anchors.groupBy("label", "vector").agg(F.min("vec_id").alias("query")), "negatives-queries")
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    searched = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= POSITIVES + 1).select(
        "vec_id", "label", "vector"), "negatives-searched")
    near = stored(_top(_searched(queries, searched, _positives), POSITIVES + 1, "query").select("query", "vec_id", "score"), "negatives-positives")
    anchors = anchors.join(queries, ["label", "vector"]).select(F.col("vec_id").alias("anchor_id"), "query")
    positives = _top(anchors.join(near, "query").where("anchor_id != vec_id"), POSITIVES, "anchor_id").select(
        "anchor_id", "query", F.col("vec_id").alias("positive_id"), F.col("score").alias("given"))
    wanted = queries.join(near.groupBy("query").agg(F.collect_set("score").alias("scores")), "query")
    negatives = _top(_searched(wanted, searched, _negatives), NEGATIVES, "query", "given")
    return positives.join(negatives, ["query", "given"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("given").alias("positive_score"),
        F.col("score").alias("negative_score"))
