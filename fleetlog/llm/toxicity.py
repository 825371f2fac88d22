"""Toxic documents and the sentences that make them so, learned from document labels alone.

Each sentence gets a probability from a logistic model over its words and
their beginnings, which catch inflected forms never seen before.  A document is toxic if at least one sentence is, so its probability is the noisy-or of its
sentences, and the weights are fitted through that rule on labelled documents.  One insult in a long clean text is then enough, and the
sentences that carry the score can be named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for fitting, at most, in expectation.
FIT_ROWS = 4_000
#: Documents with this score or more are called toxic.
TOXIC = 0.3
_LETTERS = re.compile(r"[^\W\d_]+")
_TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]+")
_ENDS = ".!?\n"


def features(word: str) -> list[str]:
    """The word itself and its beginnings of three to seven letters, marked with ``*``."""
    return [word, *(word[:n] + "*" for n in range(3, min(len(word), 8)))]


class SentenceModel:
    """Weights of words and word beginnings, and a bias; a sentence's logit is their sum."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._starts = {f[:3] for f in weights}

    def weight(self, word: str) -> float:
        """Weight of one lower-case word; 0 for those that say nothing."""
        return sum(self.weights.get(f, 0.0) for f in features(word)) if word[:3] in self._starts else 0.0

    def sentences(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Spans of the sentences in which a word has a weight, and their probabilities."""
        text, spans, sums, start, total, seen = text or "", [], [], 0, self.bias, False
        for m in _TOKENS.finditer(text):
            if m[0][0] in _ENDS:
                if seen:
                    spans.append((start, m.end()))
                    sums.append(total)
                start, total, seen = m.end(), self.bias, False
            elif w := self.weight(m[0].lower()):
                total, seen = total + w, True
        if seen:
            spans.append((start, len(text)))
            sums.append(total)
        return spans, _sigmoid(np.array(sums, float))

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; those in which no word has a weight share one term at the bias."""
        starts, total, sums, seen = self._starts, self.bias, [], False
        for word in _TOKENS.findall((text or "").lower()):
            if word[:3] in starts:
                if w := self.weight(word):
                    total, seen = total + w, True
            elif seen and word[0] in _ENDS:
                sums.append(total)
                total, seen = self.bias, False
        sums.append(total)
        return float(-np.expm1(-np.logaddexp(0, np.array(sums)).sum()))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(
    texts: list[str | None], labels: np.ndarray, stands_for: np.ndarray | None = None, least_docs: int = 4, steps: int = 200, keep: float = 0.3,
) -> SentenceModel:
    """Fit weights on document labels through the noisy-or.

    ``stands_for`` is the number of documents that each text stands for, 1 if
    not given; it keeps a sample's scores at the label mix of the whole table.

    Only features of at least ``least_docs`` toxic documents, and twice as common
    there as in clean ones, take part.  An L1 penalty draws weights to 0, and
    those below ``keep`` are dropped.  Without both
    labels the model gives every text the same score.
    """
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return SentenceModel({}, 4.0 if len(labels) and labels[0] else -6.0)
    portion = np.ones(len(labels)) if stands_for is None else np.asarray(stands_for, float)
    portion = portion / portion.sum()

    def documents_with(label: int, among: dict[str, int] | None) -> dict[str, int]:
        """Documents of the label that have each feature."""
        found: dict[str, int] = {} if among is None else dict.fromkeys(among, 0)
        for text, own in zip(texts, labels):
            if own == label:
                for f in {f for w in set(_LETTERS.findall((text or "").lower())) for f in features(w) if among is None or f in found}:
                    found[f] = found.get(f, 0) + 1
        return found

    # Only what recurs in toxic documents is looked up in the clean ones, which keeps the counts small.
    in_toxic = {f: n for f, n in documents_with(1, None).items() if n >= least_docs}
    in_clean = documents_with(0, in_toxic)
    odds = 2 * (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    marks = sorted(f for f, n in in_toxic.items() if n > odds * (in_clean[f] + 0.5))
    number = {f: n for n, f in enumerate(marks)}
    rows, cols, doc_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in re.split(r"[.!?\n]+", (text or "").lower()):
            ids = {number[f] for w in set(_LETTERS.findall(sentence)) for f in features(w) if f in number}
            if ids or not doc_of or doc_of[-1] != d:
                rows += [len(doc_of)] * len(ids)
                cols += ids
                doc_of.append(d)
    rows, cols, doc_of = np.array(rows, np.int64), np.array(cols, np.int64), np.array(doc_of)
    w, bias = np.zeros(len(number)), -4.0
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for t in range(1, steps + 1):
        z = bias + np.bincount(rows, w[cols], minlength=len(doc_of))
        clean = np.exp(-np.bincount(doc_of, np.logaddexp(0, z), minlength=len(labels)))
        toxic = np.maximum(1 - clean, 1e-9)
        # Slope of the log-likelihood in a sentence's logit.
        slope = _sigmoid(z) * (np.where(labels > 0, clean / toxic, -1.0) * portion)[doc_of]
        g, gb = -np.bincount(cols, slope[rows], minlength=len(w)), -slope.sum()
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        mb, vb = 0.9 * mb + 0.1 * gb, 0.999 * vb + 0.001 * gb * gb
        rate = 0.15 * (1 - t / (steps + 1))
        scale = np.sqrt(v / (1 - 0.999**t)) + 1e-6
        w -= rate * (m / (1 - 0.9**t)) / scale
        w = np.sign(w) * np.maximum(np.abs(w) - rate * 3e-5 / scale, 0)
        bias -= 0.3 * rate * (mb / (1 - 0.9**t)) / (np.sqrt(vb / (1 - 0.999**t)) + 1e-6)
    names = list(number)
    return SentenceModel({names[i]: float(w[i]) for i in np.flatnonzero(np.abs(w) >= keep)}, float(bias))


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, fit_rows: int = FIT_ROWS) -> SentenceModel:
    """Fit on ``text`` of ``docs`` and ``toxic`` of ``labels``, joined by ``doc_id``.

    ``usable`` is a condition on ``doc_id`` for rows that may be learned from.  A
    hash of the id picks about ``fit_rows`` of them, half of each label where
    there are enough; the bound keeps the fit on one machine.  A row
    stands for more of its label the fewer of them are picked, so a score means
    the same at every size of the table.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    known = known.filter(usable) if usable is not None else known
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, fit_rows / 2 / n)).otherwise(share)
    picked = known.withColumn("share", share).filter(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(), 1 / rows["share"].to_numpy())


def score(docs: DataFrame, model: SentenceModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the probability that the text is toxic.  Null and empty texts get the lowest."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype=float)

    return docs.withColumn(column, of(F.col(text)))


def toxic_sentences(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """``doc_id, sentence, start, score`` for every sentence whose own probability is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = SentenceModel(*shared.value)
        for frame in batches:
            found = []
            for i, text in zip(frame["doc_id"], frame["text"]):
                spans, scores = own.sentences(text)
                found += [(i, text[a:b].strip(), a, s) for (a, b), s in zip(spans, scores) if s >= least]
            yield pd.DataFrame(found, columns=["doc_id", "sentence", "start", "score"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id long, sentence string, start int, score double")
