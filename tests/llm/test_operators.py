"""Training-data operators against brute force and exact round trips.

All texts, chat turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profilesync.llm import bpe, chat, embedding_dedup, language, line_dedup, mixing, quality, shingle_join, toxicity
from profilesync.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, ids string"


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(4000)}x" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts with copies, near copies, NULLs, empty and repeated rows, and a column with a clashing name."""
    rng, rows = random.Random(3), []
    for i in range(0, 60, 3):
        text = sentence(rng, rng.choice([3, 8, 40, 150, 400]))
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        rows += [(i, text), (i + 1, text), (i + 2, " ".join(changed))]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "<|endoftext|>  a\n b"), (104, "x" * 3000), (0, rows[0][1]), (None, "alone here")]
    return spark.createDataFrame([(i, t, "en" if i else None, "s" if i and i % 2 else None, "old") for i, t in rows], DOCS).cache()


def test_chat_examples_give_back_their_turns(spark):
    turns = [(1, 0, "system", "be <|end|> nice"), (1, 1, "user", "<\\|turn|> [INST]"), (1, 2, "assistant", "</s>[/INST]"),
             (1, 3, "user", None), (2, None, None, "no role"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.summarise_conversations(chat.expand_replies(table)).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.expand_replies(table.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    reference, file = Tokenizer.from_file(bpe.default_tokenizer()), bpe.default_tokenizer()
    rows = bpe.decode_ids(bpe.encode_texts(documents, file), file).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row["ids"] == reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_shingle_groups_equal_brute_force(documents):
    sets = {}
    for row in documents.where("doc_id is not null").collect():
        words = (row["text"] or "").lower().split()
        sets[row["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in shingle_join.near_duplicate_groups(documents).where("doc_id is not null").collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
    assert shingle_join.near_duplicate_groups(documents.limit(0)).count() == 0


def test_no_shingle_link_is_lost(spark):
    """Crowded groups whose members drift apart, and short texts whose shingles may all fall into one segment."""
    rng, texts = random.Random(9), []
    for _ in range(12):
        family = [sentence(rng, 60).split(" ")]
        for _ in range(40):
            changed = list(rng.choice(family))
            changed[rng.randrange(60)] = sentence(rng, 1)
            family.append(changed)
        texts += [" ".join(words) for words in family]
    for _ in range(700):
        text = sentence(rng, 10)
        texts += [text, f"{text} {sentence(rng, 2)}"]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    holders, group = {}, list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in set().union(*(holders.get(s, ()) for s in own)):
            if 4 * len(own & sets[j]) >= 3 * len(own | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
        for s in own:
            holders.setdefault(s, []).append(i)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicate_groups(table).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_large_groups_take_few_links_and_comparisons(spark, monkeypatch):
    """Exact copies, and made-up versions of a text: those with three changed words are linked by those with one only."""
    rng, compared, linked = random.Random(10), [], []
    verified, connected = shingle_join._verified, shingle_join.connected_groups

    def verify(pairs, texts):
        compared.append(pairs.count())
        return verified(pairs, texts)

    def connect(links):
        linked.append(links.count() if not linked else None)
        return connected(links)

    monkeypatch.setattr(shingle_join, "_verified", verify)
    monkeypatch.setattr(shingle_join, "connected_groups", connect)
    words, texts = sentence(rng, 200).split(" "), [sentence(rng, 50)] * 300
    for i in range(300):
        changed = list(words)
        for at in rng.sample(range(200), 1 if i % 5 == 4 else 3):
            changed[at] = f"changed{rng.randrange(10**6)}"
        texts.append(" ".join(changed))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = shingle_join.near_duplicate_groups(table).groupBy("component_id").count().collect()
    assert sorted((r["component_id"], r["count"]) for r in groups) == [(0, 300), (300, 300)]
    assert linked[0] <= 300 and compared[-1] < 30, (linked, compared)


def test_repeated_lines_stay_once(spark):
    rng = random.Random(5)
    line, other = sentence(rng, 120), sentence(rng, 120)
    near = line.replace(line.split(" ")[60], "changed", 1)
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"short\n{line.upper()}!"), (3, near), (4, None), (5, ""), (None, "no id\nshort")]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[0][1] and got[2]["text"] == "short" and got[2]["n_removed"] == 1
    assert (got[4]["text"], got[5]["text"], got[None]["text"]) == (None, "", "no id\nshort")


def test_lines_that_differ_in_a_number_stay(spark):
    """With 1,500 numbers, some share a letter under one salt; lines of six words must be equal."""
    rows = [(i, f"invoice number for this month {i}") for i in range(1500)]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").count() == 0


def test_repeated_lines_without_spaces_stay_once(spark):
    """Made-up notices; repeated rows keep the same lines, and other columns stay."""
    notice, other = "本网站使用浏览器缓存来改善服务", "この記事は会員だけが読めます"
    rows = [(1, notice, "x"), (2, f"{other}\n{notice}。", "y"), (2, f"{other}\n{notice}。", "y"), (3, "天气很好", "z"), (4, "天气很好", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_removed string")
    got = [(r["doc_id"], r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(table).orderBy("doc_id").collect()]
    assert got == [(1, notice, 0), (2, other, 1), (2, other, 1), (3, "天气很好", 0), (4, "天气很好", 0)]
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_lines_with_few_changed_words_are_found(spark):
    """Long lines share a passage, so that its runs are crowded; each line has one copy at the limit of similarity."""
    rng, rows = random.Random(6), []
    for size in [6, 7, 10, 14, 20, 32, 60] * 30:
        words = (["the", "same", "passage", "here"] if size > 20 else []) + sentence(rng, size).split(" ")
        changed = list(words)
        for at in rng.sample(range(len(words)), int(len(words) * 0.15 + 1e-9)):
            changed[at] = f"changed{rng.randrange(10**6)}"
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(changed))]
    rows += [(len(rows), "one two three four five six"), (len(rows) + 1, "one two three and four five six")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0")
    assert sorted(r["doc_id"] for r in got.collect()) == list(range(1, len(rows), 2))


def test_a_common_phrase_does_not_bring_lines_together(spark):
    """Word numbers of made-up lines: all hold the same eight words in a row, and 24 of their own."""
    rng = random.Random(7)
    rows = [(i, [rng.randrange(2**31) for _ in range(12)] + list(range(8)) + [rng.randrange(2**31) for _ in range(12)]) for i in range(1600)]
    runs = line_dedup.indexed_runs(spark.createDataFrame(rows, "line long, codes array<int>"))
    assert runs.select("line").distinct().count() == len(rows)
    assert runs.groupBy("run").count().where("count > 1").count() == 0


def test_line_search_deletes_its_tables(spark):
    runs = Path(shared_dir(spark).removeprefix("file://")) / "runs"
    before = set(runs.glob("dedup-*"))
    rows = [(1, "one line of six plain words"), (2, "One line of six plain words.")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [path.name[:13] for path in set(runs.glob("dedup-*")) - before] == ["dedup-removed"]
    assert [r["n_removed"] for r in left.orderBy("doc_id").collect()] == [0, 1]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 32))
    vectors = np.concatenate([centres, centres + 0.1 * rng.standard_normal((20, 32)), centres[:3] * 2]).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in embedding_dedup.link_near_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(got[i]["component_id"] == i % 20 for i in range(len(vectors)))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_vectors_with_repeated_and_missing_ids(spark):
    """Id 1 has two vectors, each with a copy elsewhere."""
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (4, [-1.0, 0.0]), (4, [-1.0, 0.0])]
    got = embedding_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (None, 0, None, True), (4, 1, 4, True), (4, 1, 4, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert embedding_dedup.link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vector_buckets_stay_small_and_hold_near_pairs():
    """Pairs at exactly the least cosine; unrelated vectors that share buckets must not grow with their number."""
    random, size = np.random.default_rng(5), 64
    for count in (400, 2000, 10_000):
        tables, projections = embedding_dedup.hash_sizes(count)
        one = random.standard_normal((count // 2, size))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        side = random.standard_normal(one.shape)
        side -= (side * one).sum(axis=1, keepdims=True) * one
        other = 0.95 * one + math.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
        batch = pa.RecordBatch.from_pydict({"vector": pa.array(range(2 * len(one))), "embedding": pa.array(list(np.concatenate([one, other])))})
        codes = np.concatenate([np.stack(b["codes"].to_numpy(zero_copy_only=False)) for b in embedding_dedup._hash(tables, projections, iter([batch]))])
        near = codes[:len(one)] == codes[len(one):]
        assert near.any(axis=1).mean() > 0.92
        met = sum((np.unique(column, return_counts=True)[1] ** 2).sum() - len(codes) for column in codes.T) - 2 * near.sum()
        assert met / len(codes) < 1.5


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(1, 60)), "abc"[i % 3] if i % 7 else None) for i in range(600)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mix.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect():
        assert abs(row["taken"] - row["target"]) <= 0.02 * row["target"] and row["over"] <= 0


def test_mixed_corpus_keeps_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, "no id", "a"), (None, "none here either", "a"), (7, "first text", "a"), (7, "second text", "a"), (7, "second text", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own"))
    assert sorted(map(str, corpus_pipeline.mix_by_source(spark, table, "").collect())) == sorted(map(str, table.collect()))


def test_repeated_words_and_binomial_bound(spark):
    texts = ["a b c a b c", "a b c d", "", None, "x x x x x", "p q r s p q r t q r s"]
    counts = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = [r["n_repeat_words"] for r in quality.measure(counts).orderBy("doc_id").collect()]
    assert got == [6, 0, 0, 0, 5, 10]
    tail = spark.range(1).select(quality.binomial_at_most(F.lit(2), F.lit(400), 0.02)).first()[0]
    assert tail == pytest.approx(sum(p for p in (0.98**400, 400 * 0.02 * 0.98**399, 79800 * 0.02**2 * 0.98**398)))


def test_quality_verdicts_equal_brute_force(spark):
    """Made-up texts, some with many capitals; two languages have few labels, one has none."""
    rng, rows = random.Random(8), []
    for lang, count in [("en", 700), ("de", 130), (None, 130), ("fr", 20)]:
        for _ in range(count):
            words = sentence(rng, 60).split(" ")
            capitals = 45 if rng.random() < 0.01 else rng.choice([0, 0, 5])
            rows.append((len(rows), " ".join(w.upper() if i < capitals else w for i, w in enumerate(words)), lang))
    labels = [(i, 1) for i, _, lang in rows if lang != "fr"]
    share = [sum(c.isupper() for c in text) / len(text.replace(" ", "")) for _, text, _ in rows]
    steps = {}
    for langs in (["en"], ["de", None]):
        own = [share[i] for i, _, lang in rows if lang in langs]
        certified = 0
        for cutoff in quality.SIGNALS["capital_share"][1]:
            k, n = sum(s > cutoff for s in own), len(own)
            if sum(math.comb(n, i) * 0.03**i * 0.97**(n - i) for i in range(k + 1)) > 0.05 / 3:
                break
            certified += 1
        steps |= dict.fromkeys(langs, certified)
    assert min(steps.values()) > 0
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_quality_rules(documents, good).collect()}
    for i, _, lang in rows:
        assert kept[i] == all(share[i] <= cutoff for cutoff in quality.SIGNALS["capital_share"][1][:steps.get(lang, 0)])
    assert not all(kept.values())
    assert quality.apply_quality_rules(documents.limit(0), good).count() == 0
    assert quality.apply_quality_rules(documents, good.limit(0)).where("kept").count() == len(rows)


def test_language_of_seen_and_unseen_words(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de")] * 5
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the garden"), (2, "gartenhaus"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_languages(asked, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]


def test_a_rare_language_takes_no_texts_from_others(spark):
    """Words are made up; each language has its own, and some are shared."""
    rng = random.Random(12)
    text = lambda lang: " ".join(rng.choice([f"{lang}{'abcdefghij'[rng.randrange(10)]}{'klmnopqrst'[rng.randrange(10)]}", "menu", "taxi"]) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    asked = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rare = spark.createDataFrame([(900, "saluton mondo", "eo")], asked.schema)
    model = language.learn_languages(asked.union(rare))
    assert all(r["lang_pred"] == r["lang"] for r in language.predict_languages(asked.union(rare), model).collect())
    assert language.predict_languages(asked, language.learn_languages(asked.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxicity_ranks_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda bad: sentence(rng, 30) + (" you idiot " if bad else " ") + sentence(rng, 30)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, table.where("doc_id < 300")).join(table, "doc_id").where("doc_id >= 300")
    means = {r["toxic"]: r["s"] for r in scored.groupBy("toxic").agg(F.avg("score").alias("s")).collect()}
    assert means[1] > 0.9 and means[0] < 0.1 and means[None] < 0.5


def test_splitting_lines_takes_little_memory_at_once():
    line_dedup._letters()
    texts = [" ".join(f"word{i}" for i in range(n, n + 1000)) for n in range(250)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in line_dedup._find_lines(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
