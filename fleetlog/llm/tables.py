"""Shared steps of the corpus operators: input tables, stored results and groups of rows in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back, so later jobs don't repeat the work."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """Stable split of the rows: CRC-32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def meeting_groups(index: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` into groups of bounded size in which every two of them still meet.

    Adds ``lo``, ``hi`` and ``block``.  A key of up to ``most`` rows is one group
    (0, 0).  A larger one is cut into blocks by a hash of ``member``, and each two
    blocks form a group, so a group holds about twice ``most`` rows.  In a
    group with ``lo < hi`` only pairs from different blocks are new.
    """
    sizes = index.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most)
    zero = F.lit(0)
    small = index.join(sizes, key, "left_anti").withColumns({"lo": zero, "hi": zero, "block": zero})
    blocks = F.ceil(F.col("_n") / most).cast("int")
    large = index.join(sizes, key).withColumn("_blocks", blocks).drop("_n")
    large = large.withColumn("block", F.pmod(F.xxhash64(F.lit(7), member), F.col("_blocks")).cast("int"))
    large = large.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    large = large.withColumns({"lo": F.least("block", "_other"), "hi": F.greatest("block", "_other")})
    return small.unionByName(large.select(*small.columns))


def with_value(rows: DataFrame, values: DataFrame, key: str, by: str, parts: int = 32) -> DataFrame:
    """``rows`` with the columns that ``values`` holds once for each ``key``, even where one key has a large share of the rows.

    A key's rows are dealt into ``parts`` by a hash of ``by``, and its value is
    repeated only for the parts that it has, so there are never more values than rows.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(11), by), F.lit(parts)))
    spread = values.join(dealt.select(key, "_part").distinct(), key)
    return dealt.join(spread, [key, "_part"]).drop("_part")


def in_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each group together, in order, for ``whole_groups``."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that end where a group ends, with the offsets of their groups; rows must be sorted by ``keys``."""
    held: list[pd.DataFrame] = []

    def starts_of(frame: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(frame), bool)
        new[0] = True
        for k in keys:
            v = frame[k].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for frame in batches:
        if not len(frame):
            continue
        last = int(starts_of(frame)[-1])
        if last or (held and any(held[-1][k].iloc[-1] != frame[k].iloc[0] for k in keys)):
            ready = pd.concat([*held, frame.iloc[:last]], ignore_index=True)
            if len(ready):
                yield ready, np.append(starts_of(ready), len(ready))
            held = []
        held.append(frame.iloc[last:])
    if held:
        ready = pd.concat(held, ignore_index=True)
        yield ready, np.append(starts_of(ready), len(ready))


def spanning_links(n: int, near) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects among ``n`` rows, one fewer than each connected set has rows.

    ``near(i, rest)`` tells which of the row numbers in ``rest`` row ``i`` is
    linked with.  Rows already reached are not compared again, so a dense group
    costs little more than one pass.
    """
    rest, found = np.arange(n), []
    while len(rest):
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            hit = near(i, rest)
            reached = rest[hit].tolist()
            found += [(i, j) for j in reached]
            frontier += reached
            rest = rest[~hit]
    return found
