"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from equity_income.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns ``a`` and ``b``).

    Each step hangs the neighbours of a node on the smallest of them, first the
    larger neighbours and then the others, until every node hangs on the
    smallest of its component.  Neighbours are reduced to their minimum before
    they are shuffled, so a node with very many of them is no burden.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    tree = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).where("node != up").distinct().checkpoint()
    before = None
    while (now := tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first())) != before:
        before = now
        both = tree.union(tree.select("up", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("up"))
        larger = larger.where("node != up").distinct()
        least = larger.groupBy("node").agg(F.min("up").alias("least"))
        smaller = larger.join(least, "node")
        tree = smaller.select(F.col("up").alias("node"), F.col("least").alias("up")).union(least).where("node != up").distinct().checkpoint()
    parts = tree.groupBy("node").agg(F.min("up").alias("component"))
    return parts.union(parts.select("component", "component").distinct())
