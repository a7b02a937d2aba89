"""Secrets against Python's regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from profilesync.llm import secrets

PIECES = ["password", "Passwd", "SECRET", "token", "api_key", "APIKEY", " = ", ":", "=", "'", '"', " ", "\n", "é", "😀", "hunter2hunter2", "short",
          "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "ghp_", "gho_", "x" * 40, "xoxb-", "AIza", "eyJhbGciOi.eyJzdWIiOi.c2ln", ".", "-----BEGIN RSA ",
          "PRIVATE KEY-----", "https://", "name:word@", "a b c"]


def test_spans_equal_a_full_scan(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([2, 6, 30]))) for _ in range(600)] + [None, "", "word " * 50_000 + "token=abcdefgh1"]
    rows = [(rng.randrange(500) if i % 50 else None, text, "own") for i, text in enumerate(texts)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert len(found) == len(rows)
    spans = {(r["doc_id"], r["text"]): [(s["start"], s["end"], s["kind"]) for s in r["secrets"]] for r in found}
    kinds = set()
    for doc_id, text, _ in rows:
        expected = sorted((m.start(), i, m.end(), rule.kind) for i, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "")
                          if len(m.group(rule.group)) >= rule.least_chars)
        assert spans[doc_id, text] == [(start, end, kind) for start, _, end, kind in expected]
        kinds |= {kind for *_, kind in expected}
    assert kinds == {rule.kind for rule in secrets.RULES}
    assert secrets.find_secrets(spark.createDataFrame(rows[:1], "doc_id long, text string, secrets string").limit(0)).count() == 0


def test_trigrams_that_every_match_holds():
    texts = lambda pattern: {"".join(sorted(choice)) for choice in secrets.mandatory_trigrams(pattern)}
    assert texts("abc+d") == set() and texts("(?i)ABCD") == {"abcbcd"} and texts("ab(c|d)e?f*") == {"abc", "abd"}
    assert texts("[a-z]+key_[0-9]+xyz") == {"".join(sorted(["key", "ey_", "xyz"]))} and texts("a|bcd") == set()
