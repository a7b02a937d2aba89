"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round looks up all
neighbouring pairs at once by binary search over the sorted pair keys, finds
the lowest rank of each word and merges that pair wherever it occurs in the
word. Words without a pair left are done and leave the array.

Texts are encoded whole. A NULL text counts as empty and gives no ids. The
strings of added tokens (such as ``<|endoftext|>``) become their own id
wherever they occur. Other columns of a table are kept; ``ids`` and ``decoded``
replace columns of that name. An empty table gives an empty table.
"""

from __future__ import annotations

import json
import os
import re
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from profilesync.llm.arrow import Batches, in_slices, schema_with, with_column

#: The word split of byte-level BPE vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of text encoded together, and chunks remembered between batches. They bound memory only.
SLICE_BYTES = 2_000_000
REMEMBERED_CHUNKS = 300_000
_NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The letters in which vocabulary files write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairVocabulary:
    """The tables of a tokenizer file, as arrays that travel to the tasks."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.added.values()]) + 1
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)  # by rank
        spelled = [b""] * self.size
        for token, i in ids.items():
            spelled[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            spelled[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_ends = np.cumsum([len(s) for s in spelled])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ranks = np.full(len(symbols), _NO_RANK, np.int32)  # of each symbol with the next one of its word
        fresh = np.flatnonzero(word[:-1] == word[1:])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks[fresh] = self._ranks(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            finished = lowest == _NO_RANK
            done.append((word[finished], symbols[finished]))
            hits = np.flatnonzero((ranks == lowest) & ~finished)
            if not len(hits):
                break
            # In a run such as "aaaa", every other pair is merged, from the left.
            new_run = np.append(True, np.diff(hits) > 1)
            run_start = hits[new_run][np.cumsum(new_run) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = ~finished
            keep[hits + 1] = False
            moved = np.cumsum(keep)[hits] - 1
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            ranks[moved] = _NO_RANK
            fresh = np.concatenate([moved[moved > 0] - 1, moved[moved < len(word) - 1]])
            fresh = fresh[word[fresh] == word[fresh + 1]]
        if not done:
            return np.zeros(0, np.int32), lengths
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` spell, and the number of bytes of each id."""
        ends = self.token_ends[ids]
        lengths = ends - np.where(ids > 0, self.token_ends[ids - 1], 0)
        return self.token_bytes[_spans(ends - lengths, lengths)], lengths


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class _Encoder:
    """Encodes texts, remembering the chunks that it has seen.

    A chunk is what lies between two single spaces; no word reaches over such a
    border. It is remembered without its leading space. The chunk that starts a
    text has none and is remembered with a space instead, which no other has.
    """

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary, self.words = vocabulary, regex.compile(SPLIT).findall
        self.added = vocabulary.added
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else None
        self.wide_space = re.compile(r" \s|\s ").search
        self.forget()

    def forget(self) -> None:
        self.codes = {" " + token: code for code, token in enumerate(self.added)}
        self.ids, self.ends = np.array([*self.added.values()], np.int32), np.arange(len(self.added) + 1)

    def _learn(self, chunks: list[str]) -> None:
        words, counts = [], []
        for chunk in chunks:
            found = self.words(chunk[1:] if chunk[:1] == " " else " " + chunk)
            words += found
            counts.append(len(found))
        ids, lengths = self.vocabulary.merge_words([w.encode() for w in words])
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(counts)]
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks))))
        self.ends, self.ids = np.append(self.ends, len(self.ids) + ends), np.append(self.ids, ids)

    def chunks(self, text: str) -> list[str]:
        special = any(token in text for token in self.added)
        if not special and not self.wide_space(text):
            first, *rest = text.split(" ")
            return [" " + first, *rest]
        parts = self.cut(text) if special else [text]
        words = [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        return [w[1:] if w[0] == " " != w[1:2] else " " + w for w in words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if len(self.codes) > REMEMBERED_CHUNKS:
            self.forget()
        split = [self.chunks(t) for t in texts]
        if new := list(set().union(*split).difference(self.codes)):
            self._learn(new)
        counts = np.array([len(chunks) for chunks in split])
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        starts = self.ends[codes]
        lengths = self.ends[codes + 1] - starts
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(counts)]
        return self.ids[_spans(starts, lengths)], np.diff(ends, prepend=0)


def _flat(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and where each row starts and ends in it."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    return ids.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(counts, dtype=np.int64))


def encode_batches(vocabulary: BytePairVocabulary, batches: Batches) -> Batches:
    own = _Encoder(vocabulary)
    for batch in in_slices(batches, SLICE_BYTES):
        ids, lengths = own.encode([t or "" for t in batch["text"].to_pylist()])
        ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        yield with_column(batch, "ids", pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())))


def decode_batches(vocabulary: BytePairVocabulary, batches: Batches) -> Batches:
    for batch in batches:
        ids, ends = _flat(batch["ids"])
        data, lengths = vocabulary.decode(ids)
        ends, data = np.append(0, np.cumsum(lengths, dtype=np.int64))[ends], data.tobytes()
        yield with_column(batch, "decoded", pa.array(
            [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string()))


def _digest_batches(batches: Batches) -> Batches:
    for batch in batches:
        ids, ends = _flat(batch["ids"])
        data = ids.astype("<u4").tobytes()
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(ends)),
            "ids_sha256": pa.array([sha256(data[4 * a:4 * b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
            "decoded_sha256": pa.array([sha256(t.encode()).hexdigest() for t in batch["decoded"].to_pylist()], pa.string())})


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with the column ``ids``: the ids of each whole ``text``."""
    vocabulary = BytePairVocabulary(tokenizer_file)
    return documents.mapInArrow(lambda batches: encode_batches(vocabulary, batches),
                                schema_with(documents, ids=T.ArrayType(T.IntegerType())))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that ``ids`` spell; broken UTF-8 becomes U+FFFD."""
    vocabulary = BytePairVocabulary(tokenizer_file)
    return encoded.mapInArrow(lambda batches: decode_batches(vocabulary, batches),
                              schema_with(encoded, decoded=T.StringType()))


def encoding_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` below ``root``; digests of ids and decoded text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (the text in UTF-8), both
    in hexadecimal. ``tokenizer_file`` defaults to ``default_tokenizer()``.
    """
    vocabulary = BytePairVocabulary(tokenizer_file or default_tokenizer())
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return documents.mapInArrow(
        lambda batches: _digest_batches(decode_batches(vocabulary, encode_batches(vocabulary, batches))),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
