"""A training corpus from raw documents, in stages.

Each stage takes what the one before it kept: documents in a known language,
without lines that stand elsewhere, one of each group of near copies, mixed over
their sources, and encoded to token ids. Every stage is written as Parquet and
read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.llm.bpe import default_tokenizer, encode_texts
from profilesync.llm.language import UNKNOWN, learn_languages, predict_languages
from profilesync.llm.line_dedup import drop_repeated_lines
from profilesync.llm.mixing import with_copies
from profilesync.llm.shingle_join import near_duplicate_groups
from profilesync.llm.storage import stored

#: Documents whose language is less certain are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages of the corpus."""
    judged = predict_languages(docs, learn_languages(docs))
    sure = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(sure).select(docs.columns)


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those of which nothing is left go."""
    changed = drop_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | (F.trim("text") != "")
    return changed.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without copies."""
    others = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    taken = with_copies(docs.select("doc_id", "source", "text", F.struct("*").alias("row"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", keep_new_lines),
    ("shingle_join", keep_one_of_near_copies),
    ("source_mix", mix_by_source),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
