"""Removal of repeated lines across documents, also of slightly changed ones.

Lines are compared by their words in lower case, without punctuation and spacing. In
scripts that put no spaces between words, each letter counts as a word.
Equal lines are one line from then on. Two lines count as the same when at least
``SIMILAR`` of their words are equal by edit distance. Of each connected group of
lines, the first occurrence (by ``doc_id``, then line) stays in its text.

Search. An edit changes at most ``RUN`` of a line's runs of ``RUN`` words, so similar
lines share most runs. With the runs of each line in one fixed order, the first one
that two similar lines share is among the first few of both. Only those are indexed,
and every two lines that share one are compared:

* first each with one line of its run, then those still apart with another one, which
  joins most groups at little cost;
* then all pairs that are still in different groups.

Any fixed order finds all pairs. Runs that very many lines hold come last in it, so
that a common phrase does not bring unrelated lines together.

Before whole lines are compared, their lengths and the parities of their words must
allow so few edits. No step leaves out a pair of similar lines that are not yet
connected.

Lines under ``LEAST_WORDS`` words always stay. A NULL text stays NULL and an
emptied text is an empty string. Rows that repeat both id and text keep the same
lines. A NULL ``doc_id`` comes first. Other columns are kept.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilesync.llm.arrow import Batches, in_slices
from profilesync.llm.storage import Intermediate, stored
from profilesync.operators.groups import connected_groups

LEAST_WORDS = 5
SIMILAR = 0.85
#: Words in a row that similar lines of ``LEAST_WORDS`` words or more always share, unless they are equal.
RUN = 3
#: Numbers of 64 bits that hold the parities of a line's words.
PARITIES = 4
#: First and last letters of scripts without spaces between words: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F),
            (0x20000, 0x323AF)]
#: One in so many lines is counted to find the runs that very many lines hold, and how many of those must hold one.
COUNTED, CROWDED = 16, 16
#: At most so many runs come last; more would only save time.
CROWDED_RUNS = 20_000
#: Lines, and letters of texts, that one numpy step handles, which bounds its memory.
LINES_AT_ONCE, LETTERS_AT_ONCE = 8192, 200_000
RUN_BITS = 47
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower case, 0 if it is no letter or digit; and whether it is a word by itself."""
    chars = [chr(i) for i in range(UNSPACED[-1][1] + 2)]
    lower = np.array([ord(c.lower()[0]) if c.isalpha() or c.isnumeric() else 0 for c in chars], np.uint32)
    alone = np.zeros(len(chars), bool)
    for first, last in UNSPACED:
        alone[first:last + 1] = True
    return lower, alone & (lower > 0)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * FACTORS[1]
    return numbers ^ (numbers >> np.uint64(29))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each of ``starts`` to the next."""
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, factor, np.uint64))


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _find_lines(batches: Batches) -> Batches:
    """The lines of ``LEAST_WORDS`` words or more of each ``text``: an id by their words, and a number for each word.

    Both are hashes. Tables hold these numbers, as they take less room than the words.
    """
    lower, alone = _letters()
    for batch in in_slices(batches, LETTERS_AT_ONCE):
        texts = [text or "" for text in batch["text"].to_pylist()]
        chars = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
        known = np.minimum(chars, len(lower) - 1)
        letters, single = lower[known], alone[known]
        word = letters > 0
        first = word.copy()
        first[1:] &= ~word[:-1] | single[1:] | single[:-1]
        at, starts = np.flatnonzero(word), np.flatnonzero(first)
        order = np.cumsum(first)[at] - 1  # which word a letter belongs to
        place = at - starts[order]
        codes = letters[at].astype(np.uint64) * _powers(FACTORS[0], int(place.max(initial=0)) + 1)[place]
        codes = _mixed(_sums(codes, np.flatnonzero(place == 0)))
        ends = np.flatnonzero(chars == 10)  # of lines, each text's last one included
        bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
        size = np.diff(bounds)
        long = size >= LEAST_WORDS
        codes, size = codes[np.repeat(long, size)], size[long]
        begin = np.cumsum(size) - size
        within = np.arange(len(codes)) - np.repeat(begin, size)
        line = _mixed(_sums(codes * _powers(FACTORS[2], int(size.max(initial=0)) + 1)[within], begin))
        text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        row = np.searchsorted(text_ends, ends)
        lines_before = np.searchsorted(ends, np.concatenate([[-1], text_ends[:-1]]), "right")
        number = np.arange(len(ends)) - lines_before[row]
        columns = {c: batch[c].take(pa.array(row[long])) for c in batch.schema.names if c != "text"}
        yield pa.RecordBatch.from_pydict(columns | {
            "line_no": pa.array(number[long].astype(np.int32)), "line": pa.array(line.view(np.int64)),
            "codes": _lists(size, (codes >> np.uint64(32)).astype(np.uint32).view(np.int32))})


def _line_codes(batches: Batches):
    """Per part of a batch: the lines, their sizes, and in one array each the line number and code of every word."""
    for whole in batches:
        for at in range(0, whole.num_rows, LINES_AT_ONCE):
            batch = whole.slice(at, LINES_AT_ONCE)
            size = batch["codes"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            codes = batch["codes"].flatten().to_numpy(zero_copy_only=False).view(np.uint32)
            yield batch["line"], size, np.repeat(np.arange(len(size)), size), codes


def _allowed(words: np.ndarray) -> np.ndarray:
    return np.floor(words * (1 - SIMILAR) + 1e-9).astype(np.int64)


def _runs_needed(size: np.ndarray) -> np.ndarray:
    """How many first runs of a line of ``size`` words hold one that it shares with any similar line.

    A line ``more`` words longer may differ in ``_allowed`` of its length. Each edit changes
    ``RUN`` runs at most, and one less where it adds a word.
    """
    found = np.zeros_like(size)
    for more in range(math.ceil(1 / (1 - SIMILAR))):
        edits = _allowed(size + more)
        found = np.maximum(found, np.where((edits >= more) & (edits > 0), RUN * edits - more + 1, 0))
    return found


def _find_runs(batches: Batches, crowded: np.ndarray | None = None) -> Batches:
    """Hashes of the first runs of each line, those in ``crowded`` last; of all its runs without ``crowded``."""
    for line, size, owner, codes in _line_codes(batches):
        count = max(len(codes) - RUN + 1, 0)
        hashes = sum((codes[i:count + i] * FACTORS[i] for i in range(RUN)), np.zeros(count, np.uint64))
        runs = _mixed(hashes)[owner[:count] == owner[RUN - 1:]] >> np.uint64(64 - RUN_BITS)
        owner = owner[:count][owner[:count] == owner[RUN - 1:]]
        if crowded is not None and len(crowded):
            last = crowded[np.minimum(np.searchsorted(crowded, runs), len(crowded) - 1)] == runs
            runs |= last.astype(np.uint64) << np.uint64(RUN_BITS)
        keys = np.sort(owner.astype(np.uint64) << np.uint64(RUN_BITS + 1) | runs)
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        owner = (keys >> np.uint64(RUN_BITS + 1)).astype(np.int64)
        if crowded is not None:
            wanted = np.arange(len(keys)) - np.searchsorted(owner, np.arange(len(size)))[owner] < _runs_needed(size)[owner]
            keys, owner = keys[wanted], owner[wanted]
        run = (keys & np.uint64((1 << RUN_BITS + 1) - 1)).view(np.int64)
        yield pa.RecordBatch.from_pydict({"run": pa.array(run), "line": line.take(pa.array(owner))})


def _shared_runs(batches: Batches) -> Batches:
    """Of rows sorted by ``run`` and ``line``, those whose run has several lines, with the ``first`` of these."""
    last_run, last_line, first, alone = None, None, None, False
    for batch in batches:
        run, line = (batch[c].to_numpy() for c in ("run", "line"))
        if not len(run):
            continue
        if last_run is not None:  # the last row waits for the one after it
            run, line = np.append(last_run, run), np.append(last_line, line)
        new = np.append(True, run[1:] != run[:-1])
        firsts = line[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))]
        if last_run is not None and not alone:
            firsts[:np.append(np.flatnonzero(new)[1:], len(run))[0]] = first
        begins = new.copy()
        begins[0] = last_run is None or alone
        shared = ~begins
        shared[:-1] |= ~new[1:]
        yield pa.RecordBatch.from_pydict({"run": run[:-1][shared[:-1]], "line": line[:-1][shared[:-1]], "first": firsts[:-1][shared[:-1]]})
        last_run, last_line, first, alone = run[-1], line[-1], firsts[-1], begins[-1]
    if last_run is not None and not alone:
        yield pa.RecordBatch.from_pydict({"run": [last_run], "line": [last_line], "first": [first]})


def _find_traits(batches: Batches) -> Batches:
    """The size of each line, and bits that tell for each class of words whether it has an odd number of them.

    An edit turns two bits at most.
    """
    classes = 64 * PARITIES
    for line, size, owner, codes in _line_codes(batches):
        odd = np.bincount(owner * classes + codes % classes, minlength=len(size) * classes).astype(np.uint8) & 1
        bits = np.packbits(odd).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "line": line, "size": pa.array(size.astype(np.int32)), "parities": _lists(np.full(len(size), PARITIES), bits)})


def _spell(batches: Batches) -> Batches:
    """Each line as two texts with one letter for each word, so that edit distance counts words.

    The letter is one of 20,000 from U+4E00 on. Words with the same letter in one text
    differ in the other.
    """
    for line, size, _, codes in _line_codes(batches):
        ends = pa.py_buffer(np.concatenate([[0], np.cumsum(3 * size)]).astype(np.int32))
        spelled = []
        for part in (codes % 20000, codes // 20000 % 20000):
            letter = part + 0x4E00
            utf8 = np.stack([0xE0 | letter >> 12, 0x80 | letter >> 6 & 0x3F, 0x80 | letter & 0x3F], 1).astype(np.uint8)
            spelled.append(pa.StringArray.from_buffers(len(size), ends, pa.py_buffer(utf8.tobytes())))
        yield pa.RecordBatch.from_pydict({"line": line, "letters": spelled[0], "others": spelled[1]})


def allowed_edits(words: Column) -> Column:
    """How many words may differ between similar lines, the longer of which has ``words``."""
    return F.floor(words * (1 - SIMILAR) + 1e-9).cast("int")


def _may_be_similar() -> Column:
    """Whether sizes and parities of lines ``a`` and ``b`` allow so few edits."""
    allowed = allowed_edits(F.greatest("a.size", "b.size"))
    turned = sum((F.bit_count(F.col("a.parities")[i].bitwiseXOR(F.col("b.parities")[i])) for i in range(PARITIES)), F.lit(0))
    return (F.abs(F.col("a.size") - F.col("b.size")) <= allowed) & (turned <= 2 * allowed)


def _compared(pairs: DataFrame, lines: DataFrame, kept: Intermediate) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of similar lines."""
    pairs = kept.store(pairs, "dedup-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    letters = kept.store(lines.join(named, "line", "left_semi").select("line", "codes").mapInArrow(
        _spell, "line long, letters string, others string"), "dedup-letters")
    for side in ("a", "b"):
        pairs = pairs.join(letters.select(F.col("line").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("letters", "others")]), side)
    allowed = allowed_edits(F.greatest(F.length("a_letters"), F.length("b_letters")))
    distance = lambda c: F.call_function("levenshtein", F.col(f"a_{c}"), F.col(f"b_{c}"), allowed)  # -1 if above
    links = kept.store(pairs.where(distance("letters") >= 0).where(distance("others") >= 0).select("a", "b"), "dedup-links")
    kept.drop(letters)
    return links


def _crowded_runs(lines: DataFrame) -> np.ndarray:
    """The runs that most lines hold, in order."""
    counted = lines.where(F.pmod("line", F.lit(COUNTED)) == 0).select("line", "codes")
    counts = counted.mapInArrow(_find_runs, "run long, line long").groupBy("run").agg(F.count("*").alias("n"))
    top = counts.where(F.col("n") >= CROWDED).orderBy(F.desc("n"), "run").limit(CROWDED_RUNS)
    return np.array(sorted(r["run"] for r in top.collect()), np.uint64)


def indexed_runs(lines: DataFrame) -> DataFrame:
    """``run`` and ``line``: the first runs of each line, among them one that it shares with any similar line."""
    crowded = _crowded_runs(lines)
    return lines.mapInArrow(lambda batches: _find_runs(batches, crowded), "run long, line long")


def _still_apart(shared: DataFrame, groups: DataFrame, kept: Intermediate) -> DataFrame:
    """``run``, ``line`` and its ``group`` for runs whose lines are in several groups, with a line of the last one as ``other``.

    ``shared`` is deleted on the way.
    """
    grouped = kept.store(shared.join(groups, F.col("line") == F.col("node"), "left").select(
        "run", "line", F.coalesce("component", "line").alias("group")), "dedup-groups")
    kept.drop(shared)
    several = grouped.groupBy("run").agg(F.min("group").alias("low"), F.max(F.struct("group", "line")).alias("high")).where(
        "low < high.group").select("run", F.col("high.group").alias("other_group"), F.col("high.line").alias("other"))
    apart = kept.store(grouped.join(several, "run"), "dedup-apart")
    kept.drop(grouped)
    return apart


def _likely(pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``x``, ``y``) that may be similar, once each, as ``a`` and ``b``."""
    pairs = pairs.distinct().join(traits.alias("a"), F.col("x") == F.col("a.line")).join(traits.alias("b"), F.col("y") == F.col("b.line"))
    return pairs.where(_may_be_similar()).select(F.col("x").alias("a"), F.col("y").alias("b"))


def _similar_groups(lines: DataFrame, kept: Intermediate) -> DataFrame:
    """``connected_groups`` of similar lines, given as different ``line`` (an id) and ``codes``."""
    shared = kept.store(indexed_runs(lines).repartition("run").sortWithinPartitions("run", "line").mapInArrow(
        _shared_runs, "run long, line long, first long"), "dedup-shared")
    traits = kept.store(lines.mapInArrow(_find_traits, "line long, size int, parities array<long>"), "dedup-traits")
    pairs = shared.where("line != first").select(F.col("first").alias("x"), F.col("line").alias("y"))
    groups = connected_groups(_compared(_likely(pairs, traits), lines, kept))
    apart = _still_apart(shared, groups, kept)
    pairs = apart.where("group != other_group").select(F.col("other").alias("x"), F.col("line").alias("y"))
    groups = connected_groups(groups.union(_compared(_likely(pairs, traits), lines, kept)))
    apart = _still_apart(apart, groups, kept).select("run", "line", "group").join(traits, "line")
    pairs = apart.alias("a").join(apart.alias("b"), "run").where(F.col("a.group") < F.col("b.group")).where(_may_be_similar())
    return connected_groups(groups.union(_compared(pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct(), lines, kept)))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and their number in ``n_removed``."""
    kept = Intermediate()
    text_key = F.xxhash64("text")
    texts = documents.select("doc_id", text_key.alias("text_key"), "text")
    found = T.StructType(texts.schema.fields[:2]).add("line_no", T.IntegerType()).add("line", T.LongType()).add("codes", T.ArrayType(T.IntegerType()))
    coded = kept.store(texts.mapInArrow(_find_lines, found), "dedup-lines")
    different = kept.store(coded.select("line", "codes").dropDuplicates(["line"]), "dedup-different")
    lines = kept.store(coded.drop("codes"), "dedup-places")
    kept.drop(coded)
    groups = _similar_groups(different, kept).withColumnRenamed("node", "line")
    places = lines.join(groups, "line", "left").select(
        F.coalesce("component", "line").alias("group"), F.struct("doc_id", "text_key", "line_no").alias("place"))
    first = places.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    removed = places.join(first, "group").where(~F.col("place").eqNullSafe(F.col("first"))).groupBy(
        F.col("place.doc_id").alias("in_doc"), F.col("place.text_key").alias("in_text")).agg(
        F.collect_set("place.line_no").alias("removed"))
    removed = stored(removed, "dedup-removed")
    kept.drop()
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (text_key == F.col("in_text"))
    return documents.join(removed, same, "left").withColumns({
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        "n_removed": F.coalesce(F.size("removed"), F.lit(0)),
    }).select(*[c for c in documents.columns if c != "n_removed"], "n_removed")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``drop_repeated_lines`` over all ``documents`` below ``root``: ``doc_id``, ``text``, ``n_removed``."""
    return drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
