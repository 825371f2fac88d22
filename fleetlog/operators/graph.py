"""Connected components of an undirected graph, and of the command graph: which devices reach each other.

The edges are rewritten until every component is a star around its smallest
node.  One pass hangs each node's larger neighbours on the smallest node it
knows, then does the same for its smaller neighbours; the number of passes
grows with the logarithm of a component's width, so long chains settle too.
Each pass is written to the checkpoint folder, so a lost executor repeats one
pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.metrics import from_device
from fleetlog.session import checkpoint_root


def command_edges(log: DataFrame) -> DataFrame:
    """Edges ``(network_id, a, b)`` between the sender and resolved target of device-sent COMMAND rows."""
    e = log.filter((F.col("message_type") == "COMMAND") & from_device() & F.col("target_device_id").isNotNull()
                   & F.col("source_device_id").isNotNull())
    return e.select("network_id", F.col("source_device_id").alias("a"), F.col("target_device_id").alias("b")).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def _contents(df: DataFrame) -> tuple:
    """Row count and an order-free hash, to tell whether a pass changed anything."""
    return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first())


def component_labels(edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``(*within, node, component)`` for edges ``(*within, a, b)``; ``component`` is the smallest node reached.

    Nodes named by an edge appear once each, those linked only to themselves
    too.  Edges with a null end link nothing and are left out.  ``within``
    columns keep graphs apart and may not be null.
    """
    keys = list(within)
    edges = _checkpointed(edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(*keys, "a", "b").distinct())
    nodes = edges.select(*keys, F.col("a").alias("node")).union(edges.select(*keys, F.col("b"))).distinct()
    arcs = edges.filter("a <> b").select(*keys, F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before = None
    while True:
        known = arcs.select(*keys, F.col("lo").alias("at"), F.col("lo").alias("least")).union(
            arcs.select(*keys, F.col("hi"), F.col("lo")))
        known = known.groupBy(*keys, "at").agg(F.min("least").alias("least"))
        up = arcs.withColumnRenamed("lo", "at").join(known, [*keys, "at"]).select(*keys, "hi", F.col("least").alias("lo")).distinct()
        best = up.groupBy(*keys, "hi").agg(F.min("lo").alias("least"))
        down = up.join(best, [*keys, "hi"]).filter("lo <> least").select(*keys, F.col("lo").alias("hi"), F.col("least").alias("lo"))
        arcs = _checkpointed(down.union(best.select(*keys, "hi", "least")).distinct())
        now = _contents(arcs)
        if now == before:
            break
        before = now
    stars = arcs.groupBy(*keys, F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return nodes.join(stars, [*keys, "node"], "left").select(*keys, "node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(network_id, device_id, component_id, component_size)`` for an undirected edge list ``(network_id, a, b)``.

    ``component_id`` is the smallest device id in the component.
    """
    labels = component_labels(edges, ("network_id",))
    size = labels.groupBy("network_id", "component").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(size, on=["network_id", "component"])
    return out.select("network_id", F.col("node").alias("device_id"), F.col("component").alias("component_id"), "component_size")


def command_graph_components(log: DataFrame) -> DataFrame:
    """Components of devices linked by resolved commands, per network, from the event log."""
    return connected_components(command_edges(log))
