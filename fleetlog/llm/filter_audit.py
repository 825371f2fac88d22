"""How text filters interact: what each removes in every order they could be applied in.

A document is described by a mask with one bit for each filter it fails.  For
every mask there is one big integer whose 64-bit fields hold what happens to
such a document at each step of each order.  Multiplied by the number of
documents and summed over the masks of a part, it holds all counts of that part
at once; no field can run over into the next below 2**63 documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.tables import stored

#: The filters, by the letters that name them: too few words, too few distinct ones, too many capitals, markup-like symbols, repeated text.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(128, 192))  # bytes of a UTF-8 character after its first
_MEASURES = ("removed", "redundant", "good_lost", "toxic_lost")
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")


def text_mask(text: bytes | None) -> int:
    """Bits of the filters that a text fails by itself: all but the last, which compares texts."""
    text = text or b""
    words = text.split()
    few = len(words) < 200
    dull = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * len(text.translate(None, _CONTINUED))
    marked = len(text.translate(None, _SYMBOLS)) < len(text)
    return few | dull << 1 | loud << 2 | marked << 3


@lru_cache(maxsize=1)
def _orders() -> tuple[list[str], np.ndarray]:
    """All orders of the filters, as text and as filter numbers by order and step."""
    orders = list(permutations(range(len(FILTERS))))
    return ["".join(FILTERS[f] for f in o) for o in orders], np.array(orders)


@lru_cache(maxsize=None)
def packed_outcomes(mask: int, good: bool, toxic: bool) -> int:
    """What happens to a document with these failures at every step of every order, one 64-bit field for each measure and step."""
    fails = (mask >> _orders()[1] & 1).astype(np.uint64)
    before = np.cumsum(fails, axis=1) - fails
    removed, redundant = fails * (before == 0), fails * (before > 0)
    return int.from_bytes(np.stack([removed, redundant, removed * good, removed * toxic]).astype("<u8").tobytes(), "little")


def _unpacked(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part from its documents by mask."""
    names, orders = _orders()
    total = sum(int(n) * packed_outcomes(int(m), bool(g), bool(t)) for m, g, t, n in zip(counts["mask"], counts["good"], counts["toxic"], counts["n"]))
    fields = np.frombuffer(total.to_bytes(len(_MEASURES) * orders.size * 8, "little"), "<u8").astype(np.int64).reshape(-1, *orders.shape)
    removed, masks = fields[0], counts["mask"].to_numpy()
    alone = np.array([counts["n"][masks == 1 << f].sum() for f in range(len(FILTERS))])
    shares = np.array([removed[orders == f].sum() for f in range(len(FILTERS))])
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": np.repeat(names, orders.shape[1]), "step": np.tile(np.arange(1, orders.shape[1] + 1), len(names)),
        "kept": (counts["n"].sum() - np.cumsum(removed, axis=1)).ravel(), "unique_fails": alone[orders].ravel(), "shapley": shares[orders].ravel(),
    } | {name: fields[i].ravel() for i, name in enumerate(_MEASURES)})


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: ``part, mask, good, toxic, n``.

    Of all documents with one text, that with the smallest id passes the last
    filter and the others fail it; no document is compared with another one, as
    each text's first document is subtracted from the count of all.
    """

    @F.arrow_udf("int")
    def mask_of(texts: pa.Array) -> pa.Array:
        return pa.array([text_mask(t) for t in texts.to_pylist()], pa.int32())

    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("digest"), mask_of(text).alias("mask"))
    marked = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = stored(rows.join(marks, "doc_id", "left").select("doc_id", "part", "digest", "mask", *marked), "text-masks")

    kind = ["part", "mask", "good", "toxic"]
    every = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    first = first.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    copy = F.col("mask").bitwiseOR(F.lit(_COPY)).alias("mask")
    n = every.select("part", copy, "good", "toxic", "n").unionByName(first).unionByName(
        first.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
    return n.groupBy(*kind).agg(F.sum("n").alias("n")).filter("n > 0")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with document counts.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which names the part; a null
    source is an empty part and a null text an empty one.  ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; documents without labels count as
    neither good nor toxic, and one of several labels that says so is enough.
    ``kept`` documents are left after the step, which ``removed`` some; others
    would have gone too but were removed earlier (``redundant``) or fail no other
    filter (``unique_fails``).  ``shapley`` sums up what the filter removes over
    all orders.  Rows that share an id and a text are copies of each other but
    for one; a null id ranks below all others.
    """
    return failures(docs, labels).groupBy("part").applyInPandas(_unpacked, _AUDIT)
