"""Near copies among vectors by a forest of random-projection trees.

Each tree cuts the vectors again and again by a random direction at the median.
Vectors close to a cut go to both sides, so near copies seldom part, and several
trees make up for those that do.  Vectors are compared only within leaves.  The
cuts are learned from a bounded sample and all vectors are sent through them.

Equal vectors are compared once.  Leaves yield the links that connect their near
copies, not all pairs; the number of links of each vector is counted afterwards
inside the groups found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.tables import in_groups, meeting_groups, spanning_links, stored, whole_groups
from fleetlog.llm.vectors import dimensions, is_finite, matrix
from fleetlog.operators.graph import component_labels

TREES = 4
LEAF_ROWS = 1_000
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1_500


class ProjectionTree:
    """Random directions and medians; ``overlap`` is how near a cut a vector belongs to both sides."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, overlap: float, rng: np.random.Generator):
        self.overlap = overlap
        self.directions: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.sides: list[list[int]] = []
        self._grow(sample, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> int:
        """Number of the new inner node, or -1 for a leaf."""
        if len(rows) <= max(leaf_rows, 8):
            return -1
        direction = rng.normal(size=rows.shape[1])
        direction /= np.linalg.norm(direction)
        along = rows @ direction
        cut = float(np.median(along))
        low, high = rows[along <= cut + self.overlap], rows[along > cut - self.overlap]
        if max(len(low), len(high)) > 0.9 * len(rows):
            return -1
        node = len(self.cuts)
        self.directions.append(direction)
        self.cuts.append(cut)
        self.sides.append([-1, -1])
        self.sides[node] = [self._grow(low, leaf_rows, rng), self._grow(high, leaf_rows, rng)]
        return node

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row near cuts is in several leaves."""
        found_rows, found_leaves = [], []
        waiting = [(0 if self.cuts else -1, 0, np.arange(len(rows)))]
        while waiting:
            node, leaf, own = waiting.pop()
            if node < 0:
                found_rows.append(own)
                found_leaves.append(np.full(len(own), leaf))
                continue
            along = rows[own] @ self.directions[node] - self.cuts[node]
            low, high = self.sides[node]
            waiting.append((low, 2 * node + 1, own[along <= self.overlap]))
            waiting.append((high, 2 * node + 2, own[along > -self.overlap]))
        return np.concatenate(found_rows), np.concatenate(found_leaves)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_copies(vectors: DataFrame, least: float = 0.98, trees: int = TREES, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS,
                block_rows: int = BLOCK_ROWS, seed: int = 11) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors of one
    label are linked if their cosine, in double precision, is at least
    ``least``; ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the vector that has it.
    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, are linked with nothing.  Shorter vectors count as if
    zeros followed.  Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    # Equal vectors of a label form one class, named by a digest of both.
    digest = F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))
    named = vectors.select("vec_id", "label", "embedding", F.when(usable, digest).alias("class"))
    classes = stored(named.filter("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")), "vector-classes")

    per_label = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total, largest = per_label.agg(F.sum("n"), F.max("n")).first()
    width = dimensions(classes, "embedding")
    sample = classes.orderBy(F.xxhash64("class")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    forest = []
    if total:
        known, rng = _unit(matrix(sample, width)), np.random.default_rng(seed)
        # A leaf of the sample stands for so many vectors of the largest label; near copies lie within ``span`` of each other.
        in_sample, span = leaf_rows * len(known) / largest, np.sqrt(2 - 2 * least)
        forest = [ProjectionTree(known, in_sample, span / np.sqrt(width), rng) for _ in range(trees)]
    shared = spark.sparkContext.broadcast(forest)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = _unit(matrix(frame["embedding"], width))
            for number, tree in enumerate(shared.value):
                own, leaf = tree.leaves(rows)
                part = frame.iloc[own]
                yield pd.DataFrame({"leaf": [f"{label}/{number}/{x}" for label, x in zip(part["label"], leaf)],
                                    "class": part["class"].to_numpy(), "embedding": part["embedding"].to_numpy()})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, offsets in whole_groups(batches, ["leaf", "lo", "hi"]):
            found = []
            for a, b in zip(offsets, offsets[1:]):
                if b - a > 1:
                    unit, names = _unit(matrix(frame["embedding"].iloc[a:b], width)), frame["class"].iloc[a:b].to_numpy()
                    near = unit @ unit.T >= least
                    np.fill_diagonal(near, False)
                    some = np.flatnonzero(near.any(axis=1))
                    near, names = near[np.ix_(some, some)], names[some]
                    found += [(names[i], names[j]) for i, j in spanning_links(len(some), lambda i, rest: near[i, rest])]
            yield pd.DataFrame(found, columns=["a", "b"], dtype=object)

    index = classes.select("class", "label", "embedding").mapInPandas(send, f"leaf string, class string, embedding {dict(classes.dtypes)['embedding']}")
    leaves = in_groups(meeting_groups(index, "leaf", "class", block_rows).drop("block"), ["leaf", "lo", "hi"])
    groups = component_labels(leaves.mapInPandas(link, "a string, b string")).withColumnsRenamed({"node": "class", "component": "group"})
    members = stored(classes.join(groups, "class").select("group", "class", "embedding", "copies", "least_id"), "vector-groups")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, offsets in whole_groups(batches, ["group", "lo", "hi"]):
            copies, block, lo, hi = (frame[c].to_numpy() for c in ("copies", "block", "lo", "hi"))
            for a, b in zip(offsets, offsets[1:]):
                unit = _unit(matrix(frame["embedding"].iloc[a:b], width))
                near = unit @ unit.T >= least
                np.fill_diagonal(near, False)
                if lo[a] < hi[a]:
                    near &= block[a:b, None] != block[None, a:b]
                yield pd.DataFrame({"class": frame["class"].iloc[a:b].to_numpy(), "links": near @ copies[a:b]})

    dealt = in_groups(meeting_groups(members, "group", "class", block_rows), ["group", "lo", "hi"])
    links = dealt.mapInPandas(tally, "class string, links long").groupBy("class").agg(F.sum("links").alias("links"))
    least_ids = members.groupBy("group").agg(F.min("least_id").alias("component"))
    found = members.select("group", "class").join(least_ids, "group").join(links, "class").drop("group")
    found = classes.select("class", "copies", "least_id").join(found, "class", "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "least_id").alias("component"))
    out = named.select("vec_id", "class").join(found, "class", "left")
    component = F.when(F.col("n").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    out = out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
