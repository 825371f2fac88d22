"""Language of a text by unigram word pieces, summed over all ways to cut its words.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum, over all segmentations into pieces, of the
product of their probabilities; the forward algorithm adds them up without
listing them.  Expectation-maximisation fits the pieces to word counts of each
language, so nothing depends on one tokenizer's choice of segmentation.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents per language used for fitting, at most, in expectation.
FIT_ROWS = 600
UNKNOWN = "und"
#: Letters of a run that are learned from together; longer runs come in parts when fitting, but are scored whole.
FIT_LETTERS = 64
#: Bytes up to which runs are scored side by side, and starting positions of a longer run that are looked up together.
_SHORT = 256
_POSITIONS = 100_000
#: Characters of text scored together, and words whose scores are remembered meanwhile.
_AT_ONCE = 2_000_000
_REMEMBERED = 400_000


def letter_pieces(path: str) -> list[bytes]:
    """Pieces of a file of base64 pieces and ranks that lower-case words can hold.

    All single bytes are among them, so every word has a segmentation.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    fitting = {p for p in pieces if p and all(b >= 128 or 97 <= b <= 122 for b in p)}
    return sorted(fitting | {bytes([b]) for b in range(256)})


class PieceModel:
    """Probabilities of pieces by language, and the forward sums over segmentations."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages, self.longest = languages, max(map(len, pieces))
        self.weights = np.full((len(pieces), len(languages)), 1 / len(pieces))
        # A trie as a table: the node after each node and byte, 0 if none; the root is 0.
        nodes: dict[bytes, int] = {b"": 0}
        for p in pieces:
            for n in range(1, len(p) + 1):
                nodes.setdefault(p[:n], len(nodes))
        self.after = np.zeros((len(nodes), 256), np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        for path, node in nodes.items():
            if path:
                self.after[nodes[path[:-1]], path[-1]] = node
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        self._forget()

    def _grid(self, words: list[str]) -> tuple[np.ndarray, list[list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Word lengths in bytes, and for each end position the pieces that may end there: (start, words, pieces)."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        size = np.array([len(r) for r in raw])
        longest = int(size.max())
        text = np.ascontiguousarray(np.frombuffer(b"".join(r.ljust(longest, b"\0") for r in raw), np.uint8).reshape(len(raw), -1).T)
        ends: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(longest + 1)]
        for start in range(longest):
            alive, node = np.flatnonzero(size > start), 0
            for end in range(start, longest):
                node = self.after[node, text[end, alive]]
                there = np.flatnonzero(node)
                alive, node = alive[there], node[there]
                if not len(alive):
                    break
                piece = self.piece[node]
                whole = piece >= 0
                ends[end + 1].append((start, alive[whole], piece[whole]))
        return size, ends

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        raw = [len(w) > _SHORT // 4 and len(w.encode("utf-8", "surrogatepass")) > _SHORT for w in words]
        for i in np.flatnonzero(raw):
            out[i] = self._run_score(words[i].encode("utf-8", "surrogatepass"))
        order = sorted((i for i, long in enumerate(raw) if not long), key=lambda i: len(words[i]))
        for at in range(0, len(order), 10_000):
            own = order[at: at + 10_000]
            size, ends = self._grid([words[i] for i in own])
            out[own] = self._forward(size, ends, np.log(self.weights))[size, np.arange(len(own))]
        return out

    def _run_score(self, run: bytes) -> np.ndarray:
        """:meth:`word_scores` of one long run, position by position.

        Each position hands its sum on to where the pieces that start there end.
        Sums are scaled on the way, so they cannot underflow.
        """
        text = np.frombuffer(run, np.uint8)
        total, log = np.zeros((len(text) + self.longest + 1, len(self.languages))), np.zeros(len(self.languages))
        total[0] = 1
        for at in range(0, len(text), _POSITIONS):
            start = np.arange(at, min(at + _POSITIONS, len(text)))
            node, found = np.zeros(len(start), np.int64), []
            for depth in range(self.longest):
                inside = start + depth < len(text)
                start, node = start[inside], node[inside]
                node = self.after[node, text[start + depth]]
                start, node = start[node > 0], node[node > 0]
                whole = self.piece[node] >= 0
                found.append(np.stack([start[whole], start[whole] + depth + 1, self.piece[node[whole]]]))
            start, end, piece = np.concatenate(found, axis=1)
            order = np.argsort(start, kind="stable")
            end, piece, cuts = end[order], piece[order], np.searchsorted(start[order], np.arange(at, at + _POSITIONS + 1))
            for own in range(at, min(at + _POSITIONS, len(text))):
                if own % 8 == 0:
                    scale = total[own].copy()
                    log += np.log(scale)
                    total[own: own + self.longest] /= scale
                a, b = cuts[own - at], cuts[own - at + 1]
                total[end[a:b]] += total[own] * self.weights[piece[a:b]]
        return log + np.log(total[len(text)])

    @staticmethod
    def _forward(size: np.ndarray, ends: list, logs: np.ndarray) -> np.ndarray:
        """Log-probability of every beginning of every word: by bytes, words and languages.

        The sums at each position are scaled by their largest term, so long words cannot underflow.
        """
        total = np.full((len(ends), len(size), logs.shape[1]), -np.inf)
        total[0] = 0
        for end, reached in enumerate(ends[1:], 1):
            terms = [total[start, rows] + logs[piece] for start, rows, piece in reached]
            most, scaled = total[end], np.zeros(total.shape[1:])
            for (_, rows, _), term in zip(reached, terms):
                most[rows] = np.maximum(most[rows], term)
            for (_, rows, _), term in zip(reached, terms):
                scaled[rows] += np.exp(term - most[rows])
            most += np.log(np.maximum(scaled, 1))
        return total

    def fit(self, counts: list[Counter], rounds: int = 4, smoothing: float = 0.02) -> "PieceModel":
        """Expectation-maximisation of each language's piece probabilities on its word counts."""
        for _ in range(rounds):
            expected = np.zeros_like(self.weights)
            for language, own in enumerate(counts):
                words, logs = sorted(own, key=len), np.log(self.weights[:, [language]])
                for at in range(0, len(words), 10_000):
                    part = words[at: at + 10_000]
                    size, ends = self._grid(part)
                    before = self._forward(size, ends, logs)[:, :, 0]
                    # How often a cut is expected at each position; each piece that ends there takes its share to its start.
                    cuts = np.zeros_like(before)
                    cuts[size, np.arange(len(part))] = [own[w] for w in part]
                    for end in range(len(ends) - 1, 0, -1):
                        for start, rows, piece in ends[end]:
                            flow = cuts[end, rows] * np.exp(before[start, rows] + logs[piece, 0] - before[end, rows])
                            cuts[start, rows] += flow
                            expected[:, language] += np.bincount(piece, flow, minlength=len(logs))
            # What no language uses gets the same probability in each, so it speaks for none.
            size = np.maximum(expected.sum(axis=0), 1)
            expected += smoothing * len(size) * size / size.sum()
            self.weights = expected / expected.sum(axis=0)
        return self

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability among those learned."""
        names, sure, at = [], [], 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars < _AT_ONCE):
                chars += len(texts[end] or "")
                end += 1
            if len(self.number) > _REMEMBERED:
                self._forget()
            found = [np.array([self.number[w] for w in letter_runs(t)], np.int64) for t in texts[at:end]]
            fresh = list(islice(self.number, len(self.scores), None))
            if fresh:
                self.scores = np.concatenate([self.scores, self.word_scores(fresh)])
            for words in found:
                if not len(words) or not self.languages:
                    names.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                z = self.scores[words].sum(axis=0)
                best = int(z.argmax())
                names.append(self.languages[best])
                sure.append(float(1 / np.exp(z - z[best]).sum()))
            at = end
        return names, np.array(sure, float)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("number", "scores")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        """Start the memory of scored words afresh: a row number for each word, and the rows."""
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.scores = np.zeros((0, len(self.languages)))


@lru_cache(maxsize=1)
def _letters():
    import regex

    return regex.compile(r"\p{L}+")


def letter_runs(text: str | None) -> list[str]:
    """Lower-case runs of letters, whole; digits, signs and numbers such as a superscript two are none."""
    return _letters().findall((text or "").lower())


def learn(docs: DataFrame, vocabulary: str | None = None, usable: Column | None = None, fit_rows: int = FIT_ROWS) -> PieceModel:
    """Fit on ``text`` and ``lang`` of ``docs``.

    ``vocabulary`` is the path of a rank file; without it, the multilingual one
    in the folder that ``TOKENIZER_DIR`` names.  ``usable`` is a condition on
    ``doc_id`` for rows that may be learned from.  A hash of the id picks about
    ``fit_rows`` documents of each language; the bound keeps the fit on one machine.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    known = known.filter(usable) if usable is not None else known
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(rows)
    share = F.lit(0.0)
    for lang, n in rows.items():
        share = F.when(F.col("lang") == lang, min(1.0, fit_rows / n)).otherwise(share)
    picked = known.filter(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counts = [Counter() for _ in languages]
    for r in picked.select("lang", "text").toLocalIterator():
        counts[languages.index(r["lang"])].update(w[i: i + FIT_LETTERS] for w in letter_runs(r["text"]) for i in range(0, len(w), FIT_LETTERS))
    return PieceModel(letter_pieces(path), languages).fit(counts)


def identify(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned.

    Texts that are null or have no letter get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, sure = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": sure})

    # Otherwise, a filter on the language would call the model once and the column a second time.
    of = of.asNondeterministic()
    return docs.drop("lang_pred", "score").withColumn("_found", of(F.col(text))).select("*", "_found.*").drop("_found")
