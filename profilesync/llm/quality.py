"""Quality rules whose cutoffs bound the share of good documents they reject.

Each rule rejects documents whose signal (symbols, capitals, exclamation marks,
repeated lines or words) lies above a cutoff. The rules get stricter together, in
the fixed steps of ``SIGNALS``. Labelled good documents decide how many steps a
language may take: a step is certified when the exact binomial test shows that all
rules together reject less than ``FALSE_REJECTIONS`` of the good documents, and so
did every laxer step. As the order is fixed and stops at the first failure, only the
number of languages needs correction: with probability ``1 - ERROR``, no language
loses more than that share.

Languages with too few good labels to certify anything alone are judged as one
group; there the share holds for the group as a whole, not for each language. If
the group has too few as well, or a language has no label at all, only the base
rules count.

NULL and empty texts have no words and fail the base rules. Documents without a
language count as a language of their own. Repeated rows are judged each, and a
labelled document counts as often as it occurs. Empty tables give an empty result.
Columns other than ``doc_id``, ``text`` and ``lang`` are ignored. Only labels of the
documents given count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesync.llm.storage import stored
from profilesync.llm.words import SPACE, SPACES, bind, split_words

FALSE_REJECTIONS = 0.03
ERROR = 0.05
LEAST_WORDS = 50
#: Signals, and their cutoffs from the laxest step to the strictest.
SIGNALS = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", (0.5, 0.3, 0.2, 0.1, 0.05, 0.02)),
    "capital_share": ("try_divide(n_capitals, word_chars)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "exclamation_share": ("try_divide(n_exclamations, n_words)", (0.5, 0.3, 0.2, 0.1, 0.05, 0.02)),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeat_word_share": ("try_divide(n_repeat_words, n_words)", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15)),
}
STEPS = 6


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in ``words``.

    Windows are hashed, with their position in the low bits, and sorted; equal
    neighbours are repeats. Of each repeated window, the words that the window
    before it does not hold are counted.
    """
    def shift(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def with_bits(words: Column, bits: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        marked = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                             lambda i: shift("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))

        def repeats(codes: Column) -> Column:
            same = lambda x, i: F.coalesce(shift("shiftright", x.bitwiseXOR(F.get(codes, i)), bits) == 0, F.lit(False))
            return F.filter(codes, lambda x, i: same(x, i - 1) | same(x, i + 1))

        low = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
        starts = F.sort_array(F.transform(bind(F.sort_array(marked), repeats), lambda x: x.bitwiseAND(low)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, start, lambda done, at: F.struct(
            at.alias("last"), (done["n"] + F.least(F.lit(3).cast("long"), at - done["last"])).alias("n")))["n"]

    bits = lambda words: F.ceil(F.log2(F.size(words))).cast("int")
    return bind(words, lambda w: F.when(F.size(w) > 3, bind(bits(w), lambda b: with_bits(w, b))).otherwise(F.lit(0).cast("long")))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules use, for every whole text."""
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = bind(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), count_repeated_words(w).alias("n_repeat_words")))
    lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return documents.select(
        "doc_id", "lang", words.alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"),
        count("!").alias("n_exclamations")).select("*", "words.*", "lines.*").drop("words", "lines")


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` or fewer successes in ``n`` trials, summed in logarithms.

    Exact for ``k < n * p``; from there on it is at least about one half and 1 is returned.
    """
    first = n * F.log1p(F.lit(-p))
    odds = p / (1 - p)

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(done["total"], term)
        total = high + F.log1p(F.exp(F.least(done["total"], term) - high))
        return F.struct(term.alias("term"), total.alias("total"))

    steps = F.filter(F.sequence(F.lit(0).cast("long"), F.least(k, F.ceil(n * p))), lambda i: i > 0)
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add)["total"]
    return F.when(k < n * p, F.exp(total)).otherwise(1.0)


def steps_passed() -> Column:
    """How many steps, from the laxest on, leave a document in."""
    passed = [F.when(F.expr(signal) > cutoff, step).otherwise(STEPS)
              for signal, cutoffs in SIGNALS.values() for step, cutoff in enumerate(cutoffs)]
    return F.least(*passed)


def certified_steps(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                    error: float = ERROR) -> DataFrame:
    """``lang`` and ``steps``, the number of certified steps, for each language with good labels."""
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi").where(~fails_base())
    rejected = [F.count_if(steps_passed() <= step).alias(f"k{step}") for step in range(STEPS)]
    languages = good.groupBy("lang").agg(F.count("*").alias("n"), *rejected)
    everywhere = Window.partitionBy(F.lit(0))  # one row per language
    languages = languages.withColumn("level", error / F.count("*").over(everywhere))
    alone = F.pow(F.lit(1 - false_rejections), F.col("n")) <= F.col("level")
    stratum = Window.partitionBy("alone", F.when(F.col("alone"), F.struct("lang")))
    languages = languages.withColumn("alone", alone).select(
        "lang", "level", *[F.sum(c).over(stratum).alias(c) for c in ("n", *[f"k{step}" for step in range(STEPS)])])
    failed = [F.when(binomial_at_most(F.col(f"k{step}"), F.col("n"), false_rejections) > F.col("level"), step).otherwise(STEPS)
              for step in range(STEPS)]
    return languages.select("lang", F.least(*failed).alias("steps"))


def fails_base() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of each document, ``base_failed``, and ``kept`` by base and certified rules."""
    measured = stored(measure(documents), "quality-counts")
    steps = certified_steps(measured, labels).withColumnRenamed("lang", "stratum")
    judged = measured.join(steps, F.col("lang").eqNullSafe(F.col("stratum")), "left")
    rejected = steps_passed() < F.coalesce("steps", F.lit(0))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_base().alias("base_failed"), (~fails_base() & ~rejected).alias("kept"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """``apply_quality_rules`` over all ``documents`` and ``labels`` below ``root``."""
    return apply_quality_rules(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
