"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

A text's token ids are those of its words, one after the other, and words repeat
a lot.  So documents are split into words, distinct words are encoded into a
table, and the ids are put back together by position.  Each task keeps a table
of its own beside its documents, which never leave their partition: joining
hundreds of word occurrences per document across the cluster would move more
than the texts themselves.  A word is thus encoded once in each task that meets
it, and again if the table was full and started afresh in between.  Decoding
looks each id up in a list of all pieces that every executor holds.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text encoded together, and words a task's table holds before it starts afresh.
_AT_ONCE = 1_000_000
_REMEMBERED = 300_000


def vocabulary_path(path: str | None) -> str:
    """``path``, or the English byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_symbol() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes in
    turn for the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class WordTable:
    """Distinct words with their token ids, filled as texts come.

    ``vocabulary`` is the JSON of a byte-level vocabulary whose ids follow the
    order of its merges.
    """

    def __init__(self, vocabulary: str):
        import regex
        import tiktoken
        from tokenizers import pre_tokenizers

        self.special_ids = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", ())}
        special = list(self.special_ids)
        ranks = {p: i for i, p in enumerate(pieces(vocabulary)) if p and i not in self.special_ids.values()}
        self.coder = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = regex.compile("(" + "|".join(regex.escape(s) for s in special) + ")") if special else None
        self.marks = special
        self.pattern = regex.compile(WORD_PATTERN)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.alike: set[str] = set()  # characters that pattern and splitter take for the same kind
        self.unlike: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def words_of(self, text: str) -> list[str]:
        """The words as the library of these vocabularies splits them.

        The pattern does the same, and faster, but knows another version of
        Unicode.  A text with a character that the two take for different kinds,
        such as a recently added letter, is split by the library.
        """
        if not text.isascii():
            own = set(text)
            for c in own - self.alike - self.unlike:
                probe = f"a{c}a1{c}1!{c}! {c} {c}{c}\n{c}"
                same = [m.span() for m in self.pattern.finditer(probe)] == [span for _, span in self.splitter.pre_tokenize_str(probe)]
                (self.alike if same else self.unlike).add(c)
            if not self.unlike.isdisjoint(own):
                return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def split(self, text: str | None) -> list[str]:
        """Words of the text in order; special tokens are words of their own."""
        text = text or ""
        if not any(m in text for m in self.marks):
            return self.words_of(text)
        parts = self.special.split(text)
        return [w for n, part in enumerate(parts) for w in ((part,) if n % 2 else self.words_of(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the texts in the ids, and the ids of all texts in a row."""
        sizes, ids, at = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars < _AT_ONCE):
                chars += len(texts[end] or "")
                end += 1
            if len(self.number) > _REMEMBERED:
                self._forget()
            number = self.number
            found = [np.array([number[w] for w in self.split(t)], np.int64) for t in texts[at:end]]
            self._encode_new()
            words = np.concatenate(found)
            length = self.length[words]
            after = np.cumsum(length)
            ids.append(self.ids[np.repeat(self.start[words] - after + length, length) + np.arange(length.sum())])
            ends = np.append(0, after)[np.cumsum([len(f) for f in found])]
            sizes.append(np.diff(ends, prepend=0))
            at = end
        return np.cumsum(np.concatenate(sizes)), np.concatenate(ids)

    def _encode_new(self) -> None:
        fresh = list(islice(self.number, len(self.length), None))
        if fresh:
            special, coder = self.special_ids, self.coder.encode_ordinary
            coded = [[special[w]] if w in special else coder(w) for w in fresh]
            length = np.array([len(c) for c in coded], np.int64)
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, np.array([i for c in coded for i in c], np.int32)])


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", column: str = "ids") -> DataFrame:
    """``docs`` with ``column``: the token ids of the whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file.  Special tokens
    written out in a text get their ids, and none are added.  Null texts have no
    ids, as empty ones.
    """
    with open(vocabulary_path(vocabulary), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    tables: list[WordTable] = []

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(WordTable(shared.value))
        offsets, ids = tables[0].encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    return docs.withColumn(column, ids_of(F.col(text)))


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes each id stands for, from a vocabulary's JSON; special tokens stand for their own text."""
    spec, symbols = json.loads(vocabulary), byte_of_symbol()
    by_id = {i: bytes(symbols[c] for c in p) for p, i in spec["model"]["vocab"].items() if all(c in symbols for c in p)}
    by_id |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def decode(coded: DataFrame, vocabulary: str | None = None, ids: str = "ids", column: str = "text") -> DataFrame:
    """``coded`` with ``column``: the text its ``ids`` stand for, special tokens included.

    Null ids give an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    with open(vocabulary_path(vocabulary), encoding="utf-8") as f:
        shared = coded.sparkSession.sparkContext.broadcast(pieces(f.read()))

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        piece = shared.value.__getitem__
        offsets, flat = rows.offsets.to_numpy(), rows.values.to_numpy(zero_copy_only=False)
        return pa.array([b"".join(map(piece, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])], pa.string())

    return coded.withColumn(column, text_of(F.col(ids)))


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` and the SHA-256 of its ids joined by commas and of the text decoded from them."""
    coded = encode(docs.select("doc_id", "text"), vocabulary).drop("text")
    back = decode(coded, vocabulary)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
