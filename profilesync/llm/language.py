"""Language identification: known words first, then ever shorter letter n-grams.

Learning counts the words of all texts with a known language. A word among the
most frequent ones of any language scores each language by its log frequency there,
and languages without it by one common floor, so that a language with few texts gains
nothing from the words it lacks. An unseen
word is looked at through its letter n-grams: the longest length of which at
least one n-gram is known decides, by the mean log frequency of those known.
A text's language has the greatest sum over its words.

Words are runs of letters, in lower case. NULL texts and texts without a letter
are ``und`` with score 0, and so is everything when no text has a language.
Ties go to the language first in code-point order. Repeated rows count again.
Existing columns ``lang_pred`` and ``score`` are replaced, others kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilesync.llm.arrow import Batches, in_slices, schema_with, with_column
from profilesync.llm.storage import stored

UNKNOWN = "und"
#: Most frequent words, and n-grams, that a model takes from each language; of equal counts all or none.
LANGUAGE_ENTRIES = 25_000
#: Added to the number of words (or n-grams) of each language, so that few texts give no high frequencies.
SMOOTHING = 1000
LONGEST_NGRAM = 5
#: Entries counted or remembered in a task before they are passed on or forgotten.
TASK_ENTRIES = 200_000
#: The score is the probability by so many words at most, as words are not independent.
WORDS_OF_EVIDENCE = 20
_find_words = re.compile(r"[^\W\d_]+").findall


def ngrams(word: str, n: int) -> list[str]:
    """The letter n-grams of ``word`` between its marked ends; of length 1, its letters."""
    text = f"<{word}>" if n > 1 else word
    return [text[i:i + n] for i in range(len(text) - n + 1)]


def _counted(key: str, pairs) -> Batches:
    """Counts of (lang, ``key``), summed as far as ``TASK_ENTRIES`` allows."""
    counts: Counter = Counter()

    def rows():
        langs, keys = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_pydict({
            "lang": pa.array(langs, pa.string()), key: pa.array(keys, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for lang, values, n in pairs:
        for value, times in Counter(values).items():
            counts[lang, value] += times * n
        if len(counts) > TASK_ENTRIES:
            yield rows()
            counts.clear()
    yield rows()


def _count_words(batches: Batches) -> Batches:
    return _counted("word", (
        (lang, _find_words(text.lower()), 1) for batch in in_slices(batches)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist())))


def _count_ngrams(batches: Batches) -> Batches:
    return _counted("ngram", (
        (lang, [g for size in range(1, LONGEST_NGRAM + 1) for g in ngrams(word, size)], n) for batch in batches
        for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n")))))


@dataclass
class LanguageModel:
    """Log frequencies by language, of words and of n-grams."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def score_unseen(self, word: str) -> np.ndarray:
        for n in range(min(LONGEST_NGRAM, len(word) + 2), 0, -1):
            if known := [self.grams[g] for g in ngrams(word, n) if g in self.grams]:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _log_frequencies(counts: DataFrame, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Log shares in every language of the words (or n-grams) that are among the most frequent of one."""
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("keys"))  # no sort of all keys: few numbers differ
    sizes = sizes.withColumn("so_far", F.sum("keys").over(Window.partitionBy("lang").orderBy(F.desc("n"))))
    least = sizes.where(F.col("so_far") <= LANGUAGE_ENTRIES).groupBy("lang").agg(F.min("n").alias("least"))
    top = counts.join(least, "lang").where("n >= least").select(key).distinct()
    rows = counts.join(top, key, "left_semi").toArrow()
    sums = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    totals = np.array([sums.get(lang, 0) for lang in languages], np.float64) + SMOOTHING
    index = {k: i for i, k in enumerate(sorted(set(rows[key].to_pylist())))}
    shares = np.full((len(index), len(languages)), 0.5 / totals.max(initial=SMOOTHING))
    at = {lang: i for i, lang in enumerate(languages)}
    own = np.array([at[lang] for lang in rows["lang"].to_pylist()], np.int64)
    shares[[index[k] for k in rows[key].to_pylist()], own] = rows["n"].to_numpy() / totals[own]
    return index, np.log(shares).astype(np.float32)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Count the words of all texts whose ``lang`` is known; the model itself grows with the number of languages only."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    words = known.mapInArrow(_count_words, "lang string, word string, n long")
    words = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    grams = words.mapInArrow(_count_ngrams, "lang string, ngram string, n long")
    grams = stored(grams.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "language-ngrams")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, *_log_frequencies(words, "word", languages), *_log_frequencies(grams, "ngram", languages))


def _predict(model: LanguageModel, batches: Batches) -> Batches:
    index, scores = dict(model.words), [model.word_scores]
    for batch in in_slices(batches):
        if len(index) > len(model.words) + TASK_ENTRIES:
            index, scores = dict(model.words), [model.word_scores]
        found = [_find_words((text or "").lower()) for text in batch["text"].to_pylist()]
        unseen = list(set().union(*found).difference(index))
        if unseen and model.languages:
            index.update(zip(unseen, range(len(index), len(index) + len(unseen))))
            scores = [np.concatenate([*scores, np.array([model.score_unseen(w) for w in unseen], np.float32)])]
        languages, shares = [], []
        for words in found:
            if not model.languages or not any(c.isalpha() for w in words for c in w):
                languages.append(UNKNOWN)
                shares.append(0.0)
                continue
            total = scores[0][[index[w] for w in words]].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            evidence = (total - total[best]) * min(1, WORDS_OF_EVIDENCE / len(words))
            languages.append(model.languages[best])
            shares.append(float(1 / np.exp(evidence).sum()))
        yield with_column(with_column(batch, "lang_pred", pa.array(languages, pa.string())), "score", pa.array(shares, pa.float64()))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and its ``score``, the probability among the known languages."""
    return documents.mapInArrow(lambda batches: _predict(model, batches),
                                schema_with(documents, lang_pred=T.StringType(), score=T.DoubleType()))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents`` below ``root``, learned from three in four of them.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    return predict_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
