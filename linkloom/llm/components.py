"""Connected components of a link table, as joins over narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Each round, a node takes the smallest label among itself and its
    neighbours, then that label's own label, so the distance a label travels
    doubles from round to round. Labels are written between rounds; both sides
    of every join are plain tables, which lets Spark split a hub's rows.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select("a", "b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).select(
        "node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = pairs.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        nearest = near.unionByName(labels).groupBy("node").agg(F.min("component").alias("component")).checkpoint()
        beyond = nearest.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        jumped = nearest.join(beyond, F.col("component") == F.col("_node")).select(
            "node", F.least("component", "_component").alias("component")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), "node").where("component <> _old")
        labels = jumped
        if changed.isEmpty():
            return labels
