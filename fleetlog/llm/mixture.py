"""Mix documents of many sources to target weights by weighted fair queueing.

Each source is a queue of documents in shuffled order.  A document's virtual
finish time is the number of words its source has served by its end, divided
by the source's target, so at any moment all sources stand at the same share
of their targets.  The mix takes documents in order of finish time until its
budget of words is spent; a source whose target exceeds its size starts over.

Running totals are carried across small hash buckets of a source and across
short ranges of virtual time, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
PASSES = 2
BUCKETS = 1024
RANGES = 10_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _turn(seed: int) -> Column:
    """Where a document stands in the shuffled order of its bucket."""
    return F.xxhash64(F.lit(seed), "doc_id", "size", "source")


def _bucket(turn: Column) -> Column:
    return F.pmod(turn, F.lit(BUCKETS)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add ``target`` words to a table of ``source, source_size``, one row per source.

    Sources in code-point order, null last, take the weights in turn.  They
    split ``share`` times all words by weight; a target stops at ``passes``
    times the source's size and the rest is split again, until none is above.
    """
    last = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(last) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    s = sizes.withColumns({"_weight": weight, "_most": F.col("source_size") * float(passes)})
    # Sources fill up in order of how soon a common level per weight reaches their limit.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    s = s.withColumn("_level", (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(rest))
    s = s.withColumn("_free", F.col("_level") * F.col("_weight") < F.col("_most"))
    level = F.max(F.when(F.col("_free"), F.col("_level"))).over(Window.partitionBy())
    target = F.least(F.col("_most"), F.coalesce(level * F.col("_weight"), F.col("_most")))
    return s.withColumn("target", target).drop("_weight", "_most", "_level", "_free")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES, seed: int = 17,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``.

    ``size`` is the number of words, ``taken`` how many of them the mix takes,
    repeats counted; documents are taken whole, but for the one in which the
    budget ends.  Null and empty texts have size 0 and are never taken; null is
    a source of its own.  The order depends on the seed, ids and sizes alone,
    so reruns agree; equal rows are taken one after another.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = rows.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    turn = _turn(seed)
    rows = stored(rows.withColumns({"turn": turn, "bucket": _bucket(turn)}), "mixture-rows")

    words = F.sum(F.col("size") * F.col("rows"))
    buckets = rows.groupBy("source", "bucket").agg(words.alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, passes)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    offsets = buckets.join(targets, buckets["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    offsets = offsets.withColumnsRenamed({"source": "_source", "bucket": "_bucket"})

    in_bucket = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = rows.withColumn("end", F.sum(F.col("size") * F.col("rows")).over(in_bucket))
    queue = queue.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    queue = queue.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    served = F.col("before") + F.col("end") - F.col("size") * (F.col("rows") - F.col("copy"))
    queue = stored(queue.select("doc_id", "source", "size", "source_size", "target", "turn", "copy", served.alias("served")), "mixture-queue")

    def finish(n: int) -> Column:
        return (F.col("served") + n * F.col("source_size")) / F.col("target")

    budget = share * (targets.agg(F.sum("source_size")).first()[0] or 0)
    each_pass = F.explode(F.array(*[F.struct(finish(n).alias("finish"), F.lit(n).alias("again")) for n in range(passes)]))
    jobs = queue.filter("size > 0").select("size", "turn", "doc_id", "copy", each_pass.alias("j")).select("size", "turn", "doc_id", "copy", "j.*")
    jobs = jobs.withColumn("span", F.floor(F.least(F.col("finish"), F.lit(float(passes))) * RANGES))
    spans = jobs.groupBy("span").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("span"))
    last = spans.withColumn("after", so_far).filter(F.col("after") > budget).orderBy("span").first()
    out = ["doc_id", "source", "size", "source_size", "target"]
    if last is None:
        return queue.select(*out, (F.col("size") * passes).alias("taken"))

    # Inside the range where the budget ends, documents are counted one by one.
    order = ["finish", "turn", "doc_id", "copy", "again"]
    one_by_one = Window.partitionBy("span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cut = jobs.filter(F.col("span") == last["span"]).withColumn("after", F.sum("size").over(one_by_one) + (last["after"] - last["words"]))
    cut = cut.filter(F.col("after") > budget).orderBy(*order).first()
    left = int(budget) - (cut["after"] - cut["size"])

    def part(n: int) -> Column:
        place = F.struct(finish(n).alias("a"), F.col("turn").alias("b"), F.coalesce("doc_id", F.lit(-2**63)).alias("c"), F.col("copy").alias("d"), F.lit(n).alias("e"))
        at = F.struct(F.lit(cut["finish"]).alias("a"), F.lit(cut["turn"]).cast("long").alias("b"),
                      F.lit(-2**63 if cut["doc_id"] is None else cut["doc_id"]).cast("long").alias("c"), F.lit(cut["copy"]).cast("long").alias("d"), F.lit(cut["again"]).alias("e"))
        return F.when(place < at, F.col("size")).when(place == at, F.lit(left).cast("long")).otherwise(F.lit(0).cast("long"))

    taken = sum((part(n) for n in range(1, passes)), part(0))
    return queue.select(*out, F.when(F.col("size") > 0, taken).otherwise(F.lit(0).cast("long")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: whole documents, left out or repeated.

    A document of which the mix takes only a part stays if that is half of it or
    more, and rows alike in id, source and size are repeated alike.  Documents
    without words are left out.  A source serves its documents in order, so
    where it stops in each pass tells what is taken; the texts stay where they are.
    """
    turn = _turn(seed)
    place = F.struct(_bucket(turn).alias("bucket"), turn.alias("turn"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), F.col("size"))
    taken = mix(docs, weights, share, passes, seed).filter("size > 0").groupBy("doc_id", "source", "size").agg(
        F.round(F.sum("taken") / F.sum("size")).alias("times"))
    stops = taken.groupBy(F.col("source").alias("served")).agg(*[F.max(F.when(F.col("times") >= n, place)).alias(f"stop{n}") for n in range(1, passes + 1)])
    # Written first, so that Spark sees how small the table is and does not move the texts to it.
    stops = stored(stops, "mixture-stops")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")).filter("size > 0")
    rows = rows.join(stops, F.col("source").eqNullSafe(F.col("served")))
    times = sum(F.when(place <= F.col(f"stop{n}"), 1).otherwise(0) for n in range(1, passes + 1))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
