"""Lines that many documents repeat, found through a sharded minimal perfect hash.

Each distinct line that more than one document holds gets a slot of its own in
its shard, without gaps, and the slots' fingerprints, document counts and last
documents lie in plain arrays.  Documents send the hashes of their lines to the
shards, look them up there and hear which lines to drop.  Lines are never
compared or joined; a line that is not in the index has another fingerprint
than the slot it falls on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.tables import stored

#: Distinct lines of a shard, about, and lines looked up there by one task.
SHARD_LINES = 250_000
LOOKUPS = 250_000
#: Stands for a missing document id; it ranks below all others.
_NO_ID = -(2**63)
_ARRAYS = ("bits", "sizes", "prints", "counts", "last")


def line_keys(text: bytes | None) -> list[bytes]:
    """Each line without white space at its ends and with A-Z in lower case; null and empty texts are one empty line."""
    return [line.strip().lower() for line in (text or b"").split(b"\n")]


def line_hashes(keys: list[bytes], least_chars: int) -> np.ndarray:
    """128-bit hashes of the keys as two columns; zeros for keys under ``least_chars`` code points."""
    import xxhash

    none = bytes(16)
    long = (len(k) >= least_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= least_chars) for k in keys)
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) if use else none for k, use in zip(keys, long)), np.int64).reshape(-1, 2)


class PerfectHash:
    """Slots 0 to n - 1 for n distinct pairs of 64-bit hashes.

    Level by level, keys that fall on a bit of their own keep it and the others
    go on to the next level.  A key's slot is the number of bits set before its
    own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        x = high ^ (low + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((x ^ x >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        bits, sizes = [], []
        while len(high):
            size = 64 * (len(high) * 2 // 64 + 1)
            place = cls._place(high, low, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            rest = ~alone[place]
            high, low = high[rest], low[rest]
        return cls(np.concatenate(bits), np.array(sizes, np.int64))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that is not among them, any slot or -1."""
        out, open_, start = np.full(len(high), -1), np.arange(len(high)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + self._place(high[open_], low[open_], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (self.before[place >> 6] + below)[hit]
            open_, start = open_[~hit], start + size
        return out


def _index(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard's perfect hash and arrays as a row of bytes."""
    high, low = (lines[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    table = PerfectHash.of(high, low)
    order = np.argsort(table.slots(high, low))
    arrays = table.bits, table.sizes, low[order], lines["docs"].to_numpy()[order], lines["last"].to_numpy()[order]
    return pd.DataFrame({"shard": lines["shard"].iloc[:1]} | {name: [a.tobytes()] for name, a in zip(_ARRAYS, arrays)})


def repeated(keys: DataFrame, least_docs: int) -> DataFrame:
    """``doc, high, low`` of the ``keys`` that ``least_docs`` documents hold, but for the last of these documents.

    ``keys`` has the same columns, with each line of a document once.
    """
    held = keys.groupBy("high", "low").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last")).filter("docs > 1")
    held = stored(held, "held-lines")
    shards = held.count() // SHARD_LINES + 1
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    index = held.select(shard, "*").groupBy("shard").applyInPandas(_index, "shard int, " + ", ".join(f"{a} binary" for a in _ARRAYS))

    # Shards with many lookups are copied for several tasks.  The list of shards is short: each stands for many distinct lines.
    asked = keys.select(shard, "*")
    parts = F.broadcast(asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LOOKUPS).cast("int").alias("parts")))
    asked = asked.join(parts, "shard").select("shard", F.pmod(F.xxhash64("doc", "low"), "parts").cast("int").alias("part"), "doc", "high", "low")
    index = index.join(parts, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *_ARRAYS)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = None
        for frame in batches:
            for at, own in frame.groupby(["shard", "part"], sort=False):
                if own["bits"].iloc[0] is not None:  # the arrays come before their lookups
                    bits, sizes, prints, counts, last = (np.frombuffer(own[a].iloc[0], t) for a, t in zip(_ARRAYS, ("u8", "i8", "u8", "i8", "i8")))
                    table, place = PerfectHash(bits, sizes), at
                    own = own.iloc[1:]
                if table is None or place != at or not len(own):
                    continue
                high, low, doc = (own[c].to_numpy(np.int64) for c in ("high", "low", "doc"))
                slot = table.slots(high.view(np.uint64), low.view(np.uint64))
                drop = (slot >= 0) & (prints[slot] == low.view(np.uint64)) & (counts[slot] >= least_docs) & (last[slot] != doc)
                yield pd.DataFrame({"doc": doc[drop], "high": high[drop], "low": low[drop]})

    both = index.unionByName(asked, allowMissingColumns=True).fillna(0, ["doc", "high", "low"])
    both = both.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("bits").isNull())
    return both.mapInPandas(look_up, "doc long, high long, low long")


def drop_repeated(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """``docs`` without lines that ``least_docs`` documents or more hold, which stay in the document with the largest id only.

    Lines are compared without white space at their ends and without the case of
    A-Z, and count from ``least_chars`` code points on.  ``text`` holds the lines
    left, ``n_lines`` how many there were and ``n_dropped`` how many went.  A null
    text is an empty one.  Each row is a document; rows that share the largest id
    all keep the line, and a null id ranks below all others.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))

    @F.arrow_udf("array<struct<high:long,low:long>>")
    def hashes_of(texts: pa.Array) -> pa.Array:
        found = [line_hashes([*set(line_keys(t))], least_chars) for t in texts.to_pylist()]
        found = [f[f.any(axis=1)] for f in found]
        flat = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["high", "low"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pairs)

    @F.arrow_udf("struct<text:binary,n_lines:long,n_dropped:long>")
    def left(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, n, gone = [], [], []
        for text, drop in zip(texts.to_pylist(), drops):
            lines = (text or b"").split(b"\n")
            stay = lines
            if drop.is_valid:
                out = np.isin(line_hashes(line_keys(text), least_chars)[:, 0], drop.values.to_numpy())
                stay = [line for line, o in zip(lines, out) if not o]
            kept.append(b"\n".join(stay))
            n.append(len(lines))
            gone.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    text = F.col("text").cast("binary")
    keys = stored(docs.select(doc.alias("doc"), F.inline(hashes_of(text))), "line-keys")
    drops = repeated(keys, least_docs).groupBy("doc").agg(F.collect_set("high").alias("drops"))
    # The columns of a document travel as one, so none can clash with those added here.
    whole = docs.select(doc.alias("doc"), F.struct(*docs.columns).alias("row")).join(drops, "doc", "left")
    done = whole.select("row", left(F.col("row.text").cast("binary"), "drops").alias("done"))
    new = {"text": F.col("done.text").cast("string"), "n_lines": F.col("done.n_lines"), "n_dropped": F.col("done.n_dropped")}
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in new]
    return done.select(*old, *[c.alias(name) for name, c in new.items()])
