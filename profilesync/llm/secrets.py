"""Passwords, keys and tokens in texts, found through a trigram index.

Each rule is a regular expression. From it follow the trigrams (in lower case) that any
match must hold, as alternatives of which one must be there in full. The index lists, for
every such trigram, the documents that hold it; a rule's candidates are the documents in
all lists of an alternative. Only they are searched with the expression. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.

Matches are the leftmost ones that do not overlap, per rule. Positions count characters
from 0, ends are exclusive. NULL and empty texts hold nothing. Rows that repeat an id are
searched each on its own, for all rules that either may match; a NULL ``doc_id`` is an id.
The column ``secrets`` is replaced, all others are kept.
"""

from __future__ import annotations

import re._parser as regex
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.llm.storage import stored
from profilesync.llm.words import bind


@dataclass(frozen=True)
class Rule:
    """What to look for. Matches whose text in ``group`` is shorter than ``least_chars`` do not count."""

    kind: str
    pattern: str
    least_chars: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)
#: Texts that a part of an expression may stand for; with more, the part is taken as unknown.
MOST_TEXTS = 64


def _texts(parts) -> set[str] | None:
    """All texts that a parsed expression matches, or None if they are too many."""
    found = {""}
    for kind, value in parts:
        own = None
        if kind is regex.LITERAL:
            own = {chr(value)}
        elif kind is regex.IN and all(k is regex.LITERAL for k, _ in value):
            own = {chr(v) for _, v in value}
        elif kind is regex.SUBPATTERN:
            own = _texts(value[-1])
        elif kind is regex.BRANCH:
            choices = [_texts(choice) for choice in value[1]]
            own = None if None in choices else set().union(*choices)
        elif kind is regex.MAX_REPEAT and value[:2] == (0, 1):
            own = _texts(value[2])
            own = None if own is None else own | {""}
        if own is None or len(found) * len(own) > MOST_TEXTS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, one of which every match of ``pattern`` holds in full; none if it can do without."""
    runs, found = [[]], []
    for part in regex.parse(pattern):
        if _texts([part]) is None:
            runs.append([])
        elif _texts(runs[-1] + [part]) is None:
            runs.append([part])
        else:
            runs[-1].append(part)
    for run in runs:
        sets = {frozenset(text[i:i + 3].lower() for i in range(len(text) - 2)) for text in _texts(run)}
        if all(sets):
            found.append(sets)
    joined = {frozenset().union(*choice) for choice in product(*found)} if found else set()
    return sorted((own for own in joined if not any(other < own for other in joined)), key=sorted)


def index_trigrams(documents: DataFrame, trigrams: set[str]) -> DataFrame:
    """The documents that hold each of ``trigrams``: ``trigram``, ``doc_id``."""
    wanted = F.array(*[F.lit(t) for t in sorted(trigrams)])
    held = bind(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def find_candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per ``doc_id`` the rules whose trigrams it holds, given each rule's ``mandatory_trigrams``."""
    rows = [F.struct(F.lit(trigram).alias("trigram"), F.lit(kind).alias("kind"), F.lit(i).alias("choice"), F.lit(len(choice)).alias("needed"))
            for kind, choices in queries.items() for i, choice in enumerate(choices) for trigram in sorted(choice)]
    wanted = postings.sparkSession.range(1).select(F.inline(F.array(*rows)))
    held = postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "choice", "needed").agg(
        F.count_distinct("trigram").alias("held"))
    return held.where("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Matches of ``rule`` as (start, number, end, kind)."""
    kind = F.struct(F.lit(0).alias("start"), F.lit(number).alias("number"), F.lit(0).alias("end"), F.lit(rule.kind).alias("kind"))

    def placed(found: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        secret = lambda match: F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        pieces = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("chars"), (F.length(secret(match)) >= rule.least_chars).alias("counts")))
        start = F.struct(F.lit(0).alias("at"), F.filter(F.array(kind), lambda _: F.lit(False)).alias("spans"))

        def add(done: Column, piece: Column) -> Column:
            first = done["at"] + piece["gap"]
            span = F.struct(first.alias("start"), F.lit(number).alias("number"), (first + piece["chars"]).alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct((first + piece["chars"]).alias("at"), F.when(
                piece["counts"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

        return F.aggregate(pieces, start, add)["spans"]

    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return bind(found, lambda f: F.when(F.size(f) > 0, placed(f)))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: all matches by start, then in the order of ``rules``."""
    documents = documents.drop("secrets")
    queries = {rule.kind: mandatory_trigrams(rule.pattern) for rule in rules}
    trigrams = {trigram for choices in queries.values() for choice in choices for trigram in choice}
    postings = stored(index_trigrams(documents, trigrams), "secret-trigrams")
    candidates = find_candidates(postings, queries).withColumnRenamed("doc_id", "candidate")
    texts = documents.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    found = [F.when(F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True), spans(F.col("text"), rule, i))
             for i, rule in enumerate(rules)]
    found = F.sort_array(F.flatten(F.filter(F.array(*found), lambda own: own.isNotNull())))
    return texts.select(*documents.columns, found.alias("secrets"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers, positions and a digest of the secrets in all ``documents`` below ``root``."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = [rule.kind for rule in RULES[:3]]
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda secrets: F.array_join(F.transform(secrets, line), ",")
    number_of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number_of, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["number"] < len(base))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
