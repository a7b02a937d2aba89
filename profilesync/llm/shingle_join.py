"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct 5-word shingles; a shorter text is one
shingle. Two documents are linked when their sets' Jaccard similarity is at
least 0.75, and connected documents form a group.

Search. All shingles are dealt by hash into segments. Linked sets differ in few
shingles, so they agree on whole segments. The number of segments follows from
the size band of the smaller set. Per band, the cheaper of two allocations is used:

* small sets: half as many segments as differences, matched when equal or when
  one holds one shingle more (each segment is also indexed with each of its
  shingles left out). By the pigeonhole principle one segment must match. It may
  be empty, so sets with a segment of one shingle or none are also indexed with
  their lowest shingles: linked sets share one of the lowest quarter of each;
* large sets: only equal segments, one more than differences, or fewer where at
  least 25 segments are still expected to stay equal (a miss has odds below 1e-10).

Documents with a common segment are candidates. First each is compared with one
other document, the same for all in a segment, which joins most groups while the
work grows with their number and not with its square. Those still apart are compared
with one document of another group in each of their segments, which joins most of the
rest. Then all candidates that are still in different groups are compared, unless the
parities of their shingles show that they differ in too many. Every link is verified
on the whole texts.

Words are runs of characters other than space and \\t to \\r, with A-Z in lower
case. NULL and empty texts have empty sets and are linked with nothing, as are
rows without ``doc_id``. Rows that repeat an id belong to one document. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.llm.arrow import Batches, in_slices
from profilesync.llm.storage import Intermediate, stored
from profilesync.operators.groups import connected_groups

SHINGLE_WORDS = 5
SMALL_SET = 64
EXPECTED_EQUAL = 25
#: Numbers of 64 bits that hold the parities of a set's shingles.
PARITIES = 8
#: Documents compared with one other in a task; more are split over several.
GROUP_MEMBERS = 500
REMEMBERED_WORDS = 300_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sets of hashed shingles, remembering the hashes of words."""

    def __init__(self):
        self.hashes: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.hashes) > REMEMBERED_WORDS:
            self.hashes.clear()
        for word in set(words).difference(self.hashes):
            self.hashes[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        span = min(SHINGLE_WORDS, len(words))
        total = np.full(max(0, len(words) - span + 1) if span else 0, span, np.uint64)
        for i in range(span):
            total = _mix(total + codes[i:i + len(total)])
        return np.unique(total)


@lru_cache(None)
def band_start(band: int) -> int:
    """The smallest set of a band. A set and one a third larger lie at most one band apart."""
    return 1 if band == 0 else band_start(band - 1) * 4 // 3 + 1


@lru_cache(None)
def segments(band: int) -> tuple[int, bool]:
    """How many segments sets are cut into when the smaller one is in ``band``, and whether one may be left out."""
    size = band_start(band + 1) - 1
    differences = (size + size * 4 // 3) // 7
    if size < SMALL_SET:
        return differences // 2 + 1, True
    enough = next((m for m in range(differences // 8 + 1, differences + 1)
                   if m * math.exp(-differences / m) >= EXPECTED_EQUAL), differences + 1)
    return enough, False


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Codes of the segments of a set; the lowest bit is set where a shingle was left out."""
    size, band, found = len(shingles), 0, []
    while band_start(band + 1) <= size:
        band += 1
    for of in {band, max(0, band - 1)} if 3 * size <= 4 * (band_start(band) - 1) else {band}:
        count, leave_out = segments(of)
        segment = ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        sums, held = np.zeros(count, np.uint64), np.bincount(segment, minlength=count)
        np.add.at(sums, segment, shingles)
        salt = np.arange(count, dtype=np.uint64) + np.uint64(of << 32)
        found.append(_mix(_mix(sums) + salt)[held > 0] & ~np.uint64(1))
        if leave_out:
            found.append((_mix(_mix(sums[segment] - shingles) + salt[segment]))[held[segment] > 1] | np.uint64(1))
            if held.min() <= 1:
                lowest = np.sort(shingles)[:size // 4 + 1]
                found.append(_mix(_mix(lowest) + np.uint64((of << 32) + count)) & ~np.uint64(1))
    return np.concatenate(found)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell for each class of shingles whether the set has an odd number; a differing shingle turns one."""
    bits = np.bincount(((shingles >> np.uint64(8)) % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES)
    return np.packbits((bits % 2).astype(bool)).view(np.int64)


def _describe(batches: Batches) -> Batches:
    """Size, key, parities and segment codes of each document's set."""
    shingle = Shingler()
    for batch in in_slices(batches, 500_000):
        sets = [shingle(text) for text in batch["text"].to_pylist()]
        codes = [signatures(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
        ends = np.cumsum([0, *map(len, codes)]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_key": pa.array([int(_mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
            "parities": pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
            "codes": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *codes])))})


def _columns(batches: Batches, *names: str) -> list[np.ndarray]:
    """Whole columns of a partition."""
    parts = [[batch[name].to_numpy(zero_copy_only=False) for name in names] for batch in batches]
    return [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*parts)] or [np.empty(0, np.int64)] * len(names)


def _shared(batches: Batches) -> Batches:
    """The rows of a partition whose segment stands in another row too."""
    docs, codes = _columns(batches, "doc_id", "code")
    order = np.argsort(codes >> 1)
    docs, codes = docs[order], codes[order]
    same = codes[1:] >> 1 == codes[:-1] >> 1
    kept = (np.append(False, same) | np.append(same, False))[:len(codes)]
    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs[kept]), "code": pa.array(codes[kept])})


def _pair_up(batches: Batches) -> Batches:
    """Each document with one of its segment, in a partition that holds all rows of its segments."""
    docs, codes, sizes, rank = _columns(batches, "doc_id", "code", "n_shingles", "rank")
    key, left_out = codes >> 1, codes & 1
    order = np.lexsort((docs, rank, left_out, key))
    key, docs, left_out, sizes = (x[order] for x in (key, docs, left_out, sizes))
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    hub = np.repeat(start, np.diff(np.append(start, len(key))))
    alike = 3 * np.maximum(sizes[hub], sizes) <= 4 * np.minimum(sizes[hub], sizes)
    fits = (left_out[hub] == 0) & (docs[hub] != docs) & alike
    pairs = np.unique(np.stack([np.minimum(docs[hub], docs)[fits], np.maximum(docs[hub], docs)[fits]]), axis=1)
    yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})


def _verify(rows: pa.Table) -> pa.Table:
    """The members of one group whose sets are similar enough to that of the document compared with."""
    shingle, a = Shingler(), rows["a"][0].as_py()
    texts = dict(zip(rows["b"].to_pylist(), rows["text"].to_pylist()))
    own, linked = shingle(texts.pop(a, None)), []
    for b, text in texts.items():
        other = shingle(text)
        common = len(np.intersect1d(own, other, assume_unique=True))
        if common and 100 * common >= 75 * (len(own) + len(other) - common):
            linked.append(b)
    return pa.table({"a": pa.array([a] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    sizes = pairs.groupBy("a").agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / GROUP_MEMBERS)
    members = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), parts).alias("part"))
    hubs = sizes.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return members.unionByName(hubs).join(texts, F.col("b") == F.col("doc_id")).select("a", "b", "part", "text").groupBy(
        "a", "part").applyInArrow(_verify, "a long, b long")


def _still_apart(members: DataFrame, groups: DataFrame, kept: Intermediate) -> DataFrame:
    """Those of the ``members`` of segments that have documents of several ``groups``, with their own as ``group``."""
    grouped = kept.store(members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        *members.columns, F.coalesce("component", "doc_id").alias("group")), "shingle-grouped")
    mixed = grouped.groupBy("segment").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(mixed, "segment", "left_semi")


def _may_be_linked() -> Column:
    """Whether members ``x`` and ``y`` of a segment match in it, and sizes and parities allow a link."""
    turned = sum((F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PARITIES)), F.lit(0))
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    return ((F.col("x.left_out") + F.col("y.left_out") < 2) & (3 * F.greatest(*sizes) <= 4 * F.least(*sizes))
            & (7 * turned <= sizes[0] + sizes[1]))


def _with_one_of_each_segment(members: DataFrame) -> DataFrame:
    """Candidates ``a`` and ``b``: each of the ``members`` with one of another group in each of its segments.

    Segments choose that one by chance, so a document meets many others of its kind.
    """
    chosen = members.groupBy("segment").agg(F.min_by(F.struct("doc_id", "group", "left_out", "n_shingles", "parities"),
                                                     F.struct("left_out", F.xxhash64("doc_id", "segment"))).alias("y"))
    pairs = members.alias("x").join(chosen, "segment").where((F.col("x.group") != F.col("y.group")) & _may_be_linked())
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _between_groups(members: DataFrame) -> DataFrame:
    """All candidates ``a`` and ``b`` in the segments of ``members`` that are in different groups."""
    pairs = members.alias("x").join(members.alias("y"), "segment").where((F.col("x.group") < F.col("y.group")) & _may_be_linked())
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest linked ``doc_id``."""
    kept = Intermediate()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    coded = kept.store(documents.mapInArrow(_describe, "doc_id long, n_shingles long, set_key long, parities array<long>, codes array<long>"), "shingle-coded")
    sets = kept.store(coded.drop("codes"), "shingle-sets")
    filled = "doc_id is not null and n_shingles > 0"
    known = sets.where(filled)
    copies = known.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = kept.store(known.join(copies, ["set_key", "n_shingles"]).select("doc_id", "first", "n_shingles").distinct(), "shingle-copies")

    codes = coded.where(filled).select("doc_id", F.explode("codes").alias("code")).repartition(F.shiftright("code", 1))
    members = kept.store(codes.mapInArrow(_shared, "doc_id long, code long").join(copies, "doc_id").select(
        F.col("first").alias("doc_id"), "code", "n_shingles").distinct(), "shingle-segments")
    kept.drop(coded)
    by_chance = members.withColumn("rank", F.xxhash64("doc_id", F.shiftright("code", 1)))
    candidates = by_chance.repartition(F.shiftright("code", 1)).mapInArrow(_pair_up, "a long, b long")
    texts = kept.store(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "shingle-texts")

    # Of each set only the first document is grouped; the sets of a repeated id belong together.
    firsts = copies.groupBy("doc_id").agg(F.min("first").alias("first"))
    repeated = copies.join(firsts.withColumnRenamed("first", "a"), "doc_id").where("a < first").select("a", F.col("first").alias("b"))
    # One link for each document usually joins its group; the others are needed only between groups.
    tried = kept.store(candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "shingle-tried")
    groups = connected_groups(kept.store(repeated.union(_verified(tried, texts)), "shingle-links"))
    about = known.select("doc_id", "n_shingles", "parities").distinct()
    segments = members.select(F.shiftright("code", 1).alias("segment"), F.col("code").bitwiseAND(F.lit(1)).alias("left_out"), "doc_id", "n_shingles")
    apart = kept.store(_still_apart(segments, groups, kept).drop("group").join(about, ["doc_id", "n_shingles"]), "shingle-apart")
    kept.drop(members)
    for candidates in (_with_one_of_each_segment, _between_groups):
        pairs = kept.store(candidates(_still_apart(apart, groups, kept)), "shingle-rest")
        groups = connected_groups(groups.union(_verified(pairs, texts).select("b", "a")))
    found = stored(sets.join(firsts, "doc_id", "left").join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")), "shingle-groups")
    kept.drop()
    return found


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """``near_duplicate_groups`` of all ``documents`` below ``root``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
