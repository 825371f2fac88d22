"""How the words of each source differ from those of the other sources of its language.

Every source gives each term of its language a price, a smoothed frequency that
depends on the term's count there and on nothing else.  So two sources are
compared by a joint table: how many terms have this count here and that count
there.  With a column for every source and count level that marks its terms, all
joint tables are one product of the matrix with its own transpose.  The product
is taken in blocks of terms with similar totals, which share few levels, and each
block's tables are priced at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import stored

SCALE = 1_000_000_000
#: Terms multiplied together, columns of a product, and distinct terms a task counts before it hands them on.
BLOCK_TERMS = 128
BLOCK_COLUMNS = 2_048
_HELD = 400_000
#: Letters in lower case and everything else that is no letter as a space; bytes from 128 on belong to other alphabets.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a null term stands for the source itself."""
    n: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in n] + [(*group, t, c, docs[group][t]) for group, own in n.items() for t, c in own.items()]
        lang, source, term, count, held = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()),
             pa.array(count, pa.int64()), pa.array(held, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            words = terms_of(text)
            n[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, n.values())) > _HELD:
            yield counted()
            n.clear()
            docs.clear()
    if n:
        yield counted()


def price(count: int, total: int, terms: int) -> int:
    """Smoothed frequency of a term in billionths, from 1 on; exact at any size."""
    return 1 + SCALE * (count + 2) // (total + 2 * terms)


def block_divergence(counts: np.ndarray, totals: list[int], terms: int, columns: int = BLOCK_COLUMNS) -> np.ndarray:
    """Sum over the rows of ``counts`` (terms by sources) of each two sources' price differences, as a matrix.

    ``totals`` are the sources' counts of all terms and ``terms`` their number.
    """
    sources = counts.shape[1]
    out = np.zeros((sources, sources), np.int64)
    levels = [np.unique(counts[:, s], return_inverse=True) for s in range(sources)]
    parts, width = [[]], 0
    for s, (level, _) in enumerate(levels):
        if parts[-1] and width + len(level) > columns:
            parts.append([])
            width = 0
        parts[-1].append(s)
        width += len(level)

    def marked(part: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A column of ones and zeros for each source and level, with the levels' prices and where each source starts."""
        starts = np.cumsum([0] + [len(levels[s][0]) for s in part])
        ones = np.zeros((len(counts), starts[-1]), np.float32)
        for start, s in zip(starts, part):
            ones[np.arange(len(counts)), start + levels[s][1]] = 1
        prices = np.array([price(int(c), totals[s], terms) for s in part for c in levels[s][0]], np.int64)
        return ones, prices, starts[:-1]

    tiles = [marked(p) for p in parts]
    for i, (ones, p, at) in enumerate(tiles):
        for j in range(i, len(tiles)):
            others, q, there = tiles[j]
            joint = ones.T @ others  # whole numbers up to the number of terms, exact as floats
            a, b = np.nonzero(joint)
            gap = p[a] - q[b]
            worth = np.zeros(joint.shape, np.int64)
            worth[a, b] = joint[a, b].astype(np.int64) * (gap * gap // (p[a] + q[b]))
            sums = np.add.reduceat(np.add.reduceat(worth, at, axis=0), there, axis=1)
            out[np.ix_(parts[i], parts[j])] = sums
            out[np.ix_(parts[j], parts[i])] = sums.T
    return out


def _quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _price(count: str, total: str, terms: str) -> Column:
    """:func:`price` of columns; decimals hold its product at any count."""
    wide = (F.col(count) + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + _quotient(wide, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)"))


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source's terms are from other sources and from the language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty.  A
    language keeps the terms that ``least_docs`` of its documents hold.  In part
    ``pair`` the item is each other source of the language and the value adds up
    ``(p - q)**2 / (p + q)``, rounded down, over all kept terms, where p and q are
    the two prices.  In part ``term`` the items are the ``top`` terms that the
    source uses more than its language does.  Sources without any kept term are
    compared too.
    """
    spark = docs.sparkSession
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    counted = docs.select(*named, F.col("text").cast("binary").alias("text")).mapInArrow(
        _count, "lang string, source string, term binary, n long, docs long")
    counted = stored(counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counted.filter("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stored(kept.filter(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    by_source = kept.select("lang", "term", "total", F.inline("counts"))

    # One entry a source; the result holds the square of their number.
    sizes = counted.filter("term is null").select("lang", "source").join(
        by_source.groupBy("lang", "source").agg(F.sum("n").alias("own")), ["lang", "source"], "left").join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all")), "lang", "left").na.fill(0)
    groups = stored(sizes, "source-sizes")
    shared = spark.sparkContext.broadcast(groups.orderBy("lang", "source").toPandas())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang: own for lang, own in shared.value.groupby("lang")}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                own = known[langs[start]]
                held = batch.column("counts").slice(start, end - start)
                rows = np.repeat(np.arange(end - start), np.diff(held.offsets.to_numpy()))
                source, n = held.flatten().flatten()
                counts = np.zeros((end - start, len(own)), np.int64)
                counts[rows, pd.Index(own["source"]).get_indexer(source.to_pandas())] = n.to_numpy()
                total = sums.setdefault(langs[start], np.zeros((len(own), len(own)), np.int64))
                for at in range(0, len(counts), BLOCK_TERMS):
                    total += block_divergence(counts[at: at + BLOCK_TERMS], own["own"].tolist(), int(own["terms"].iloc[0]))
        for lang, total in sums.items():
            names = known[lang]["source"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * total.size, "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": total.ravel()})

    near = kept.select("lang", "total", "term", "counts").repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total")
    values = near.select("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value long")
    values = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = pairs.join(values, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    priced = by_source.join(groups, ["lang", "source"]).withColumns({"p": _price("n", "own", "terms"), "q": _price("total", "all", "terms")})
    gap = F.col("p") - F.col("q")
    told = priced.filter("n > 0 and p > q").select("lang", "source", F.col("term").alias("item"), _quotient(gap * gap, F.col("p") + F.col("q")).alias("value"))
    told = told.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    out = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"rank": F.row_number().over(order), "part": F.lit("pair")}).select(*out).unionByName(
        told.withColumn("part", F.lit("term")).select(*out))
