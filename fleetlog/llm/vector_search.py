"""Exact search for the highest inner products by a dual-tree walk over a cover tree.

Queries and candidates share one cover tree: each level's centres cover all
vectors within a radius that shrinks from level to level.  The centres come from
a bounded sample; every vector is then filed under its nearest centre and the
radii are measured over all of them, so bounds hold for every row.  A larger
table gets a deeper tree.

A query group first searches the candidates nearest to it.  Then pairs of a
query node and a candidate node are followed from the root down.  A pair is left
as soon as the best inner product that its centres and radii allow falls short of
the worst k-th score among the node's queries.  The pairs of lowest nodes that
remain are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.tables import stored
from fleetlog.llm.vectors import is_finite, matrix

#: Lowest nodes of the tree at least, rows that a lowest node stands for in a large table, and sampled rows that centres come from.
NODES = 64
NODE_ROWS = 4_000
SAMPLE_ROWS = 5_000
CANDIDATE_BLOCK = 10_000
QUERY_BLOCK = 2_000
_SHRINK = 1.3


class CoverTree:
    """Centres by level; ``parents`` tells under which centre of the level above each one lies."""

    def __init__(self, sample: np.ndarray, most_nodes: int = NODES):
        root = sample[[int(np.argmin(np.linalg.norm(sample - sample.mean(axis=0), axis=1)))]]
        self.centres, self.parents = [root], [np.zeros(1, np.int64)]
        radius, under = float(np.linalg.norm(sample - root, axis=1).max()), np.zeros(len(sample), np.int64)
        while (sample != self.centres[-1][under]).any():
            radius /= _SHRINK
            chosen, parents, below = [], [], np.full(len(sample), -1)
            for parent in range(len(self.centres[-1])):
                rest = np.flatnonzero(under == parent)
                while len(rest) and len(chosen) <= most_nodes:
                    near = np.linalg.norm(sample[rest] - sample[rest[0]], axis=1) <= radius
                    below[rest[near]] = len(chosen)
                    chosen.append(rest[0])
                    parents.append(parent)
                    rest = rest[~near]
            if len(chosen) > most_nodes:
                break
            self.centres.append(sample[chosen])
            self.parents.append(np.array(parents))
            under = below

    def node_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest node of each row, going down to the nearest child, and the distance to its centre."""
        node = np.zeros(len(rows), np.int64)
        for centres, parents in zip(self.centres[1:], self.parents[1:]):
            after = np.zeros_like(node)
            for parent in np.unique(node):
                own, children = np.flatnonzero(node == parent), np.flatnonzero(parents == parent)
                away = ((rows[own, None, :] - centres[None, children, :]) ** 2).sum(axis=2) if len(children) > 1 else np.zeros((len(own), 1))
                after[own] = children[away.argmin(axis=1)]
            node = after
        return node, np.linalg.norm(rows - self.centres[-1][node], axis=1)

    def upwards(self, radius: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
        """Covering radius of every node by level, from those of the lowest nodes that ``held`` anything; -inf for nodes without rows."""
        levels = [np.where(held, radius, -np.inf)]
        for level in range(len(self.centres) - 1, 0, -1):
            away = np.linalg.norm(self.centres[level] - self.centres[level - 1][self.parents[level]], axis=1)
            above = np.full(len(self.centres[level - 1]), -np.inf)
            np.maximum.at(above, self.parents[level], away + levels[0])
            levels.insert(0, above)
        return levels

    def pairs(self, query_radius: list[np.ndarray], radius: list[np.ndarray], worst: np.ndarray) -> np.ndarray:
        """Lowest nodes, as a matrix of queries by candidates, whose rows could still beat the ``worst`` score of the query node."""
        least = [worst]
        for level in range(len(self.centres) - 1, 0, -1):
            above = np.full(len(self.centres[level - 1]), np.inf)
            np.minimum.at(above, self.parents[level], least[0])
            least.insert(0, above)
        queries = others = np.zeros(1, np.int64)
        for level, centres in enumerate(self.centres):
            if level:
                children = [np.flatnonzero(self.parents[level] == p) for p in range(len(self.centres[level - 1]))]
                grown = [np.meshgrid(children[q], children[c], indexing="ij") for q, c in zip(queries, others)]
                queries, others = (np.concatenate([g[i].ravel() for g in grown] or [np.zeros(0, np.int64)]) for i in (0, 1))
            there = (query_radius[level][queries] >= 0) & (radius[level][others] >= 0)
            queries, others = queries[there], others[there]
            norm, r, s = np.linalg.norm(centres, axis=1), query_radius[level][queries], radius[level][others]
            bound = (centres @ centres.T)[queries, others] + norm[queries] * s + norm[others] * r + r * s
            rounding = 1e-9 * (norm[queries] + r) * (norm[others] + s) + 1
            near = bound + rounding >= least[level][queries]
            queries, others = queries[near], others[near]
        out = np.zeros((len(self.centres[-1]),) * 2, bool)
        out[queries, others] = True
        return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floats do where their 53 bits suffice."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def _best(frame: pd.DataFrame, queries: pd.DataFrame, k: int, width: int) -> Iterator[pd.DataFrame]:
    """The k best candidates of ``frame`` for each query, ties to the smaller id."""
    frame = frame.sort_values("vec_id", kind="stable")
    ids, rows = frame["vec_id"].to_numpy(), matrix(frame["scaled"], width)
    for at in range(0, len(queries), 500):
        part = queries.iloc[at: at + 500]
        scores = _products(matrix(part["scaled"], width), rows)
        for own, mark, line in zip(part["vec_id"].to_numpy(), part["mark"].to_numpy(), scores):
            others = np.flatnonzero(ids != own)
            line = line[others]
            if len(line) > k:
                worst = np.partition(line, len(line) - k)[len(line) - k]
                over, even = np.flatnonzero(line > worst), np.flatnonzero(line == worst)
                take = np.concatenate([over, even[: k - len(over)]])
            else:
                take = np.arange(len(line))
            if len(take):
                yield pd.DataFrame({"query_id": own, "mark": mark, "vec_id": ids[others[take]], "score": line[take]})


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, nodes: int | None = None, sample_rows: int = SAMPLE_ROWS,
                 candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Components are taken as ``floor(scale * x)``.  Ties go to the
    smaller id.  Rows that are null, hold null or non-finite components or have no
    id take no part; shorter vectors count as if zeros followed.  Rows that share
    a query's id count as the query itself, and equal query rows are one query.
    ``nodes`` is the number of lowest nodes at most; without it, it follows the
    number of rows.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.filter(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("scaled"))
    rows, longest = usable.agg(F.count(F.lit(1)), F.max(F.size("scaled"))).first()
    width = max(1, longest or 0)
    sample = usable.orderBy(F.xxhash64("vec_id", "scaled")).limit(sample_rows).select("scaled").toPandas()["scaled"]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not len(sample):
        return empty
    tree = CoverTree(matrix(sample, width), nodes or min(max(NODES, rows // NODE_ROWS), sample_rows // 4))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at: at + 1000]
                node, away = shared.value.node_of(matrix(part["scaled"], width))
                yield part.assign(node=node, away=away)

    filed = stored(usable.mapInPandas(file, "vec_id long, scaled array<double>, node long, away double"), "filed-vectors")
    queries = filed.filter(is_query).withColumn("mark", F.xxhash64("scaled")).dropDuplicates(["vec_id", "mark"])

    def sizes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Rows and covering radius of each node."""
        n, radius = np.zeros(len(tree.centres[-1]), np.int64), np.zeros(len(tree.centres[-1]))
        for r in rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect():
            n[r["node"]], radius[r["node"]] = r["n"], r["radius"]
        return n, radius

    n, radius = sizes(filed)
    n_queries, query_radius = sizes(queries)
    if not n_queries.sum():
        return empty

    def search(pairs: np.ndarray) -> DataFrame:
        """The k best of each query among the nodes paired with its own; ``pairs`` is at most nodes by nodes large."""
        blocks = np.maximum(1, -(-n // candidate_block))
        query_blocks = np.maximum(1, -(-(pairs * n_queries[:, None]).sum(axis=0) // query_block))
        plan = [(int(q), int(c), int(blocks[c]), int(query_blocks[c])) for q, c in np.argwhere(pairs)]
        to = F.broadcast(spark.createDataFrame(plan, "node long, target long, blocks int, query_blocks int"))
        at = F.broadcast(spark.createDataFrame(sorted({p[1:] for p in plan}), "node long, blocks int, query_blocks int"))
        part = lambda key, parts: F.pmod(F.xxhash64(F.lit(9), key), parts).cast("int")
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
        asked = queries.join(to, "node").withColumns({"query_part": part("vec_id", F.col("query_blocks")), "part": every("blocks")})
        renewed = [F.col(c).alias(c) for c in ("vec_id", "scaled", "mark")]  # both sides come from one table
        asked = asked.select("target", "part", "query_part", *renewed)
        held = filed.join(at, "node").withColumns({"part": part("vec_id", F.col("blocks")), "query_part": every("query_blocks")})
        held = held.select(F.col("node").alias("target"), "part", "query_part", "vec_id", "scaled")
        keys = ["target", "part", "query_part"]

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = list(_best(held, asked, k, width)) if len(asked) and len(held) else []
            return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "mark", "vec_id", "score")})

        found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, mark long, vec_id long, score long")
        order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    between = tree.centres[-1] @ tree.centres[-1].T
    asked, there = n_queries > 0, n > 0
    first = np.zeros(between.shape, bool)
    for q in np.flatnonzero(asked):
        order = np.argsort(-np.where(there, between[q], -np.inf), kind="stable")
        enough = np.searchsorted(np.cumsum(n[order]), k + 1) + 1
        first[q, order[:enough]] = True
        first[q] &= there
    best = stored(search(first), "first-products")
    per_query = best.groupBy("query_id", "mark").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("found"))
    level = per_query.join(queries.select(F.col("vec_id").alias("query_id"), "mark", "node"), ["query_id", "mark"], "right").groupBy("node").agg(
        F.min(F.when(F.col("found") == k, F.col("worst")).otherwise(F.lit(-2**63))).alias("worst"))
    worst = np.full(len(n), np.inf)
    for r in level.collect():
        worst[r["node"]] = r["worst"]
    rest = tree.pairs(tree.upwards(query_radius, asked), tree.upwards(radius, there), worst) & ~first
    if rest.any():
        best = best.drop("rank").unionByName(search(rest).drop("rank"))
        order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
