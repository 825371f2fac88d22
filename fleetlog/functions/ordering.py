"""Ordered scans over keys that may be very large.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task.  A network (or a busy mailbox) can hold a large share of all rows,
so the scans here split each key into time buckets: the window runs inside
``(key, bucket)``, and a small per-bucket summary, scanned in bucket order,
carries totals across bucket borders.  The result equals the single-window
answer exactly.  The summary has one row per key and bucket, so it grows with
the time span, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60
_NULL_BUCKET = 2**62
_BUCKET = "_scan_bucket"


def _with_bucket(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    step = bucket_seconds * 1_000_000
    return df.withColumn(
        _BUCKET, F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(step)).cast("bigint"), F.lit(_NULL_BUCKET))
    )


def _order(ts: str, tiebreak: Sequence[str | Column]) -> list[Column]:
    cols = [F.col(ts).asc_nulls_last()]
    cols += [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in tiebreak]
    return cols


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str | Column],
    values: dict[str, Column],
    min_of: str | None = None,
    min_out: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add running sums of several values per key in ``(ts, *tiebreak)`` order, in one scan.

    ``values`` maps output names to columns.  With ``min_of`` (one of those
    names) and ``min_out``, also add the running minimum of that sum, up to
    and including each row.  Rows with a null ``ts`` come last.  Keys must be
    non-null.
    """
    keys = list(keys)
    names = list(values)
    d = _with_bucket(df, ts, bucket_seconds)
    for i, n in enumerate(names):
        d = d.withColumn(f"_scan_v{i}", values[n].cast("bigint"))
    frame = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*_order(ts, tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggs = []
    for i in range(len(names)):
        d = d.withColumn(f"_scan_l{i}", F.sum(f"_scan_v{i}").over(frame))
        aggs.append(F.sum(f"_scan_v{i}").alias(f"_scan_t{i}"))
    m = names.index(min_of) if min_of else None
    if m is not None:
        d = d.withColumn("_scan_lm", F.min(f"_scan_l{m}").over(frame))
        aggs.append(F.min(f"_scan_l{m}").alias("_scan_bm"))
    summary = d.groupBy(*keys, _BUCKET).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    keep = [*keys, _BUCKET]
    for i in range(len(names)):
        summary = summary.withColumn(f"_scan_c{i}", F.coalesce(F.sum(f"_scan_t{i}").over(before), F.lit(0)))
        keep.append(f"_scan_c{i}")
    if m is not None:
        summary = summary.withColumn("_scan_pm", F.min(F.col(f"_scan_c{m}") + F.col("_scan_bm")).over(before))
        keep.append("_scan_pm")
    d = d.join(summary.select(*keep), on=[*keys, _BUCKET], how="inner")
    for i, n in enumerate(names):
        d = d.withColumn(n, F.col(f"_scan_c{i}") + F.col(f"_scan_l{i}"))
    if m is not None:
        d = d.withColumn(min_out, F.least(F.col("_scan_pm"), F.col(f"_scan_c{m}") + F.col("_scan_lm")))
    return d.drop(*[c for c in d.columns if c.startswith("_scan_")], _BUCKET)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str | Column],
    value: Column,
    out: str,
    min_out: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the running sum of ``value`` per key in ``(ts, *tiebreak)`` order.

    With ``min_out`` also add the running minimum of that sum, up to and
    including each row.  Rows with a null ``ts`` come last.
    """
    return running_sums(df, keys, ts, tiebreak, {out: value}, out if min_out else None, min_out, bucket_seconds)


def row_number(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str | Column],
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Number rows 1, 2, ... per key in ``(ts, *tiebreak)`` order, null ``ts`` last."""
    return running_sum(df, keys, ts, tiebreak, F.lit(1), out, bucket_seconds=bucket_seconds)


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    cols: Sequence[str],
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    ts_nullable: bool = True,
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the next row of the same key, null for the last.

    Order is ``(ts, *tiebreak)``, which must be total within a key; rows with a
    null ``ts`` take no part and get a null ``out``.
    """
    keys = list(keys)
    order_cols = [ts, *tiebreak]
    src = df.filter(F.col(ts).isNotNull()) if ts_nullable else df
    d = _with_bucket(src, ts, bucket_seconds)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c) for c in order_cols])
    d = d.withColumn("_scan_next", F.lead(F.struct(*[F.col(c) for c in cols])).over(w))
    firsts = d.groupBy(*keys, _BUCKET).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_cols])).alias("_scan_first")
    )
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    firsts = firsts.withColumn("_scan_follow", F.lead("_scan_first").over(wb)).drop("_scan_first")
    d = d.join(firsts, on=[*keys, _BUCKET], how="inner")
    d = d.withColumn(out, F.coalesce(F.col("_scan_next"), F.col("_scan_follow")))
    d = d.drop("_scan_next", "_scan_follow", _BUCKET)
    if not ts_nullable:
        return d
    nulls = df.filter(F.col(ts).isNull()).withColumn(out, F.lit(None).cast(d.schema[out].dataType))
    return d.unionByName(nulls)
