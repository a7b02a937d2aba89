"""Toxicity scores from gradient-boosted trees over dense features.

A lexicon is learned from labelled texts: words that stand in a larger share of
the toxic ones. Each text is described by how densely lexicon words occur, how
strong they are, how many stand near a second-person word, and by its capitals,
punctuation and obfuscated words. Boosted trees learn the label from that, and
isotonic regression on labelled texts that the trees have not seen turns their
output into a probability. Each of the three steps has labelled texts of its own.

Labels, language, source and id are never features. At most ``TRAINING_ROWS``
labelled texts are used, chosen by hash; a text labelled both ways is toxic. NULL texts count as empty and get a score
too. With labels of one kind only, every score is their mean (0.5 without any).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array, array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.llm.arrow import Batches, in_slices
from profilesync.llm.storage import stored

TRAINING_ROWS = 100_000
LEXICON_WORDS = 200
LEAST_TEXTS = 3
LEAST_SHARE = 0.02
LEAST_LOG_RATIO = 1.5
NEAR_WORDS = 3
TREES, DEPTH = 20, 3
#: Of the labelled texts, eighths for the lexicon, then for the trees; the rest is for the calibration.
LEXICON_PART, TREES_PART = 4, 3
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(("you your yours yourself u ur du dich dir dein deine deiner euch euer ihr "
                           "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros").split())
_words = re.compile(r"[^\W\d_]+").findall
_counters = {name: re.compile(pattern).findall for name, pattern in {
    "capitals": r"[A-ZÀ-ÖØ-Þ]", "exclamations": r"[!?]", "punctuation": r"[^\w\s]",
    "obfuscated": r"[^\W\d_][*@$#%0-9]+[^\W\d_]"}.items()}


def _texts_with_word(batches: Batches) -> Batches:
    counts: Counter = Counter()
    for batch in in_slices(batches):
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts.update((word, toxic) for word in set(_words((text or "").lower())))
        if len(counts) > 200_000:
            yield _counted(counts)
            counts.clear()
    yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "word": pa.array([w for w, _ in counts], pa.string()), "toxic": pa.array([t for _, t in counts], pa.int32()),
        "n": pa.array(counts.values(), pa.int64())})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """The words that most favour toxic texts, with the log ratio of the shares of texts that hold them."""
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = labelled.mapInArrow(_texts_with_word, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    ratio = F.log((F.col("bad") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (totals.get(0, 0) + 1))
    top = counts.where(F.col("bad") >= max(LEAST_TEXTS, LEAST_SHARE * totals.get(1, 0))).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_LOG_RATIO)
    return {r["word"]: r["ratio"] for r in top.orderBy(F.desc(F.col("ratio") * F.log1p("bad")), "word").limit(LEXICON_WORDS).collect()}


def describe(text: str, lexicon: dict[str, float]) -> list[float]:
    """The features of one whole text."""
    words = _words(text.lower())
    hits = [i for i, word in enumerate(words) if word in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    strengths = sorted((lexicon[words[i]] for i in hits), reverse=True)
    size, chars = max(1, len(words)), max(1, len(text))
    return [math.log1p(len(hits)), len(hits) / size, math.log1p(len({words[i] for i in hits})), sum(strengths) / size,
            strengths[0] if hits else 0.0, sum(strengths[:3]), near / max(1, len(hits)), near / size, math.log1p(len(words)),
            *(len(find(text)) / chars for find in _counters.values())]


def _described(lexicon: dict[str, float], batches: Batches) -> Batches:
    for batch in in_slices(batches):
        rows = [describe(text or "", lexicon) for text in batch["text"].to_pylist()]
        ends = pa.array(range(0, sum(map(len, rows)) + 1, len(rows[0])), pa.int32())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "features": pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(rows), pa.float64()))})


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of each row of ``documents``, learned from ``labels`` (``doc_id``, ``toxic``)."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(8)).alias("part")
    labels = stored(labels.select("*", part).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "toxicity-labels")
    labels = F.broadcast(labels)  # TRAINING_ROWS rows at most
    lexicon = learn_lexicon(documents.select("doc_id", "text").join(
        labels.where(F.col("part") < LEXICON_PART), "doc_id").select("text", "toxic"))
    described = stored(documents.select("doc_id", "text").mapInArrow(
        lambda batches: _described(lexicon, batches), "doc_id long, features array<double>"), "toxicity-features")
    described = described.withColumn("vector", array_to_vector("features"))
    labelled = described.join(labels, "doc_id").select("part", "vector", F.col("toxic").cast("double").alias("label"))
    training = labelled.where(F.col("part").between(LEXICON_PART, LEXICON_PART + TREES_PART - 1))
    calibration = labelled.where(F.col("part") >= LEXICON_PART + TREES_PART)
    kinds = [{r["label"] for r in part.select("label").distinct().collect()} for part in (training, calibration)]
    if len(kinds[0]) < 2:
        mean = labels.agg(F.avg("toxic")).first()[0]
        return described.select("doc_id", F.lit(0.5 if mean is None else float(mean)).alias("score"))
    trees = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    raw = lambda rows: trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")
    if len(kinds[1]) < 2:
        return raw(described).select("doc_id", F.col("raw").alias("score"))
    calibrated = IsotonicRegression(featuresCol="raw").fit(raw(calibration).select("raw", "label"))
    return calibrated.transform(raw(described)).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents`` below ``root``; those with ``crc32(doc_id) mod 5`` of 0 are held out.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of one half on).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
