"""Near copies by SimHash: documents whose fingerprints differ in a few bits fall into one group.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  An inverted index over byte positions finds close fingerprints:
when at most ``bits`` of 64 bits differ, at least ``8 - bits`` of the eight
bytes agree in place.  The index is keyed by triples of positions chosen so
that any such set of agreeing bytes holds one of them; inside a posting list the
agreeing bytes are tallied, pairs below the guaranteed minimum are dropped and
the rest verified by their differing bits.  Only distinct fingerprints are
indexed, and a posting list yields the links that connect it, never all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.tables import in_groups, meeting_groups, spanning_links, stored, whole_groups, with_value
from fleetlog.operators.graph import component_labels

BLOCK_ROWS = 20_000
_AT_ONCE = 65_536


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit, the lowest bit first."""
    bits = np.unpackbits(np.append(hashes, np.zeros(-len(hashes) % 128, np.uint64)).view(np.uint8), bitorder="little")
    return bits.reshape(-1, 128, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle.  A bit is set when
    more than half of the XXH64 hashes (seed 42) have it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        spans = zip(starts[at: at + _AT_ONCE].tolist(), ends[at: at + _AT_ONCE].tolist())
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64)
        ones += _bit_counts(hashes)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with a signed 64-bit ``column`` holding each text's fingerprint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, of(F.col(text)))


def position_keys(agreeing: int) -> list[tuple[int, ...]]:
    """Byte positions to index together, such that any ``agreeing`` of the eight positions hold one of the sets.

    For four agreeing bytes: the positions are dealt into three parts in a ring;
    a triple counts if it lies in one part, or has two positions in a part and
    one in the next.  Four positions always hold such a triple.
    """
    if agreeing < 4:
        return [(p,) for p in range(8 - agreeing + 1)]
    part = lambda p: p % 3

    def counts(triple: tuple[int, ...]) -> bool:
        n = [sum(part(p) == i for p in triple) for i in range(3)]
        return max(n) == 3 or any(n[i] == 2 and n[(i + 1) % 3] == 1 for i in range(3))

    return [t for t in combinations(range(8), 3) if counts(t)]


def close_pairs(distinct: DataFrame, bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprint`` values differing in up to ``bits`` bits."""
    if not 0 <= bits <= 7:
        raise ValueError("bits must lie between 0 and 7, so that a byte agrees")
    agreeing = 8 - bits
    byte = lambda p: F.shiftrightunsigned(F.col("fingerprint"), 8 * p).bitwiseAND(F.lit(255))
    keys = []
    for n, positions in enumerate(position_keys(agreeing)):
        packed = F.lit(n).cast("long")
        for p in positions:
            packed = packed * 256 + byte(p)
        keys.append(packed)
    index = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    dealt = in_groups(meeting_groups(index, "posting", "fingerprint", block_rows).drop("block"), ["posting", "lo", "hi"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(x: np.ndarray) -> np.ndarray:
            shared = (x.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = shared >= agreeing
            close[close] = np.bitwise_count(x[close]) <= bits
            return close

        for frame, offsets in whole_groups(batches, ["posting", "lo", "hi"]):
            prints, sizes = frame["fingerprint"].to_numpy().view(np.uint64), np.diff(offsets)
            first = offsets[:-1][sizes == 2]
            hit = first[linked(prints[first] ^ prints[first + 1])]
            a, b = [prints[hit]], [prints[hit + 1]]
            for start, size in zip(offsets[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = prints[start: start + size]
                links = np.array(spanning_links(size, lambda i, rest: linked(own[rest] ^ own[i])), np.int64).reshape(-1, 2)
                a.append(own[links[:, 0]])
                b.append(own[links[:, 1]])
            yield pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return dealt.mapInPandas(compare, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, bits: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id, fingerprint, component, component_id``; ``component`` is a fingerprint that names the group."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    hashed = stored(fingerprints(narrow, shingle_words, "_text").drop("_text"), "fingerprints")
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = component_labels(close_pairs(groups.select("fingerprint"), bits))
    groups = groups.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = stored(groups.withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return with_value(hashed, with_value(groups.drop("least"), least, "component", by="fingerprint"), "fingerprint", by="doc_id")


def near_copies(docs: DataFrame, shingle_words: int = 4, bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    fingerprints that differ in up to ``bits`` bits, the document itself
    included; it is null only where no document of the group has an id.  Texts
    without words, null ones too, share fingerprint zero and are linked like
    any other.  Repeated rows are copies like any other.
    """
    out = _grouped(docs, shingle_words, bits, doc_id, text)
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    A row without an id stays only if no other row of its group has one.
    Where rows share an id, their fingerprints tell which of them is kept.
    """
    groups = _grouped(docs, shingle_words, bits, doc_id, text)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")).alias("f"))
    times = groups.groupBy(F.col("doc_id").alias("same")).agg(F.count(F.lit(1)).alias("times"))
    keep = first.select(F.col("f.doc_id").alias("id"), F.col("f.fingerprint").alias("print"))
    keep = stored(keep.join(times, F.col("id").eqNullSafe(F.col("same"))).drop("same"), "kept-ids")
    # The columns of a document travel as one, so none can clash with those added here.
    rows = docs.select(F.col(doc_id).alias("own"), F.col(text).alias("text"), F.struct(*docs.columns).alias("row"))
    # The texts meet the ids in one shuffle; hashing the ids spares the texts a sort.
    once = rows.join(keep.filter("times = 1").hint("shuffle_hash"), F.col("own").eqNullSafe(F.col("id")), "left_semi").select("row")
    # Written apart, so that Spark sees how few they mostly are and leaves the texts in place.
    shared = stored(keep.filter("times > 1"), "shared-ids")
    # Written first, as only these few rows need their fingerprints again.
    again = stored(rows.join(shared, F.col("own").eqNullSafe(F.col("id")), "left_semi"), "rows-with-shared-ids")
    again = fingerprints(again, shingle_words, "text", "found").join(
        shared, F.col("own").eqNullSafe(F.col("id")) & (F.col("found") == F.col("print")), "left_semi")
    return once.unionByName(again.dropDuplicates(["own", "found"]).select("row")).select("row.*")
