"""Token counts by greedy longest match, in one pass over each word and without building the pieces.

The vocabulary is a trie with failure links.  When no piece continues the match,
the automaton follows the link: it says how many pieces the longest-match rule
would cut off here (counted beforehand, never built) and from which node the
rest of the text goes on.  Every byte of a word is read once, whatever the pieces.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LongestMatchAutomaton:
    """Counts the pieces that greedy longest match cuts a word into.

    ``pieces`` are byte strings.  With ``continuation`` (such as ``b"##"``),
    pieces that begin with it match only inside a word and the others only at
    its start.  A word that no pieces cover counts as one unknown piece.
    """

    #: Words whose count is remembered; beyond it the memory starts afresh.
    REMEMBERED = 400_000

    def __init__(self, pieces: Iterable[bytes], continuation: bytes = b""):
        # Node 0 starts a word, node ``inner`` continues one; they are the same without a continuation mark.
        self.after: list[dict[int, int]] = [{}]
        ends = [False]
        self.inner = 0
        if continuation:
            self.after.append({})
            ends.append(False)
            self.inner = 1
        for piece in pieces:
            node = 0
            if continuation and piece.startswith(continuation) and len(piece) > len(continuation):
                node, piece = self.inner, piece[len(continuation):]
            for byte in piece:
                if byte not in self.after[node]:
                    self.after[node][byte] = len(self.after)
                    self.after.append({})
                    ends.append(False)
                node = self.after[node][byte]
            if piece:
                ends[node] = True
        # ``link`` is where matching goes on after cutting off ``popped`` pieces; None if nothing can be cut off.
        self.link: list[int | None] = [None] * len(self.after)
        self.popped = [0] * len(self.after)
        waiting = deque([0] if self.inner == 0 else [0, self.inner])
        while waiting:
            node = waiting.popleft()
            for byte, child in self.after[node].items():
                waiting.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = self.inner, 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at is not None and byte not in self.after[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[child], self.popped[child] = self.after[at][byte], popped
        self._seen: dict[bytes, int] = {}

    def pieces_in(self, word: bytes) -> int:
        """Number of pieces in one word; 0 for an empty one."""
        if not word:
            return 0
        after, link, popped = self.after, self.link, self.popped
        node, n = 0, 0
        for byte in word:
            while byte not in after[node]:
                n += popped[node]
                node = link[node]
                if node is None:
                    return 1
            node = after[node][byte]
        while node != self.inner or not n:
            n += popped[node]
            node = link[node]
            if node is None:
                return 1
        return n

    def count(self, words: Iterable[bytes]) -> int:
        """Pieces in all the words together."""
        seen, total = self._seen, 0
        for word in words:
            n = seen.get(word)
            if n is None:
                if len(seen) >= self.REMEMBERED:
                    seen.clear()
                n = seen[word] = self.pieces_in(word)
            total += n
        return total


def byte_level_pieces(path: str) -> tuple[list[bytes], list[str]]:
    """Pieces of a byte-level vocabulary file as the bytes they stand for, and its special tokens."""
    from fleetlog.llm.bpe import byte_of_symbol

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = [t["content"] for t in spec.get("added_tokens", ())]
    symbols = byte_of_symbol()
    return [bytes(symbols[c] for c in p) for p in spec["model"]["vocab"] if p not in special], special


def count_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``: runs of non-space characters, and their pieces by greedy longest match.

    ``vocabulary`` is the path of a byte-level vocabulary; without it, the
    English one in the folder that ``TOKENIZER_DIR`` names.  A word after white
    space starts with a space, as the vocabulary's pieces do; other white space
    isn't counted.  Null and empty texts have no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = docs.sparkSession.sparkContext.broadcast(byte_level_pieces(path)[0])

    @F.pandas_udf("n_words long, n_tokens long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LongestMatchAutomaton(shared.value)
        for texts in batches:
            found = []
            for t in texts:
                raw = (t or "").encode("utf-8", "surrogatepass")
                words = raw.split()
                total = automaton.count([b" " + w for w in words])
                if words and raw.startswith(words[0]):
                    total += automaton.pieces_in(words[0]) - automaton.pieces_in(b" " + words[0])
                found.append((len(words), total))
            yield pd.DataFrame(found, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.drop("n_words", "n_tokens").withColumn("_found", of(F.col(text))).select("*", "_found.*").drop("_found")
