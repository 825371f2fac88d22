"""Deal rows to shards by rendezvous hashing, so that a changed shard count moves few of them.

Every shard draws a number from the hash of its name and the row's key; the
highest draw, scaled by the shard's weight, wins.  A new shard can only win
rows for itself, and the old shards keep all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; null keys count as one key.  A shard of weight 0 wins nothing."""
    if not any(w > 0 for w in weights):
        raise ValueError("a shard with a weight above 0 is needed")

    def draw(n: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(n), key), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(n).alias("shard"))

    draws = [draw(n, w) for n, w in enumerate(weights) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard(docs: DataFrame, weights: Sequence[float] = (1.0,) * 24, new_weight: float = 1.0,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` a gapless number from 0
    inside the shard and ``grown_shard`` the shard if one more is added.  Null
    texts count as empty.  Rows with the same id share a shard; equal rows get
    neighbouring slots.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.withColumns({
        "shard": shard_of(F.col("doc_id"), weights), "grown_shard": shard_of(F.col("doc_id"), [*weights, new_weight]),
        "bucket": F.pmod(F.xxhash64("text_crc32", "doc_id", "size"), F.lit(BUCKETS)).cast("int"),
    })
    # A shard is numbered bucket by bucket, from the counts of the buckets before.
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.sum("rows").alias("n"))
    offsets = offsets.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    above = Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("last", F.sum("rows").over(above)).join(offsets, ["shard", "bucket"])
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    slot = F.col("offset") + F.col("last") - F.col("copy")
    return rows.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"), "grown_shard")
