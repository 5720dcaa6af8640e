"""Connected components of a link table, computed by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.sinks import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns (node, component) with one row per node that is not itself the
    smallest of its component; nodes without links and the smallest nodes have no
    row, so callers fall back to the node's own id. Links may repeat, point either
    way or join a node to itself; links with a null end are ignored.

    Alternating star steps: each node first hands its larger neighbours, then its
    smaller ones, the smallest node it knows, until nothing changes. A component
    of any diameter ends as a star after a number of steps that grows with the
    logarithm of its size. Each step's result is checkpointed in the shared
    folder, so the plan stays short, a lost executor costs one step, and both
    sides of each join are plain shuffles that adaptive execution can split when
    one node has very many neighbours.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
        .toDF("u", "v", "whole").filter("whole AND u <> v").select("u", "v").distinct().checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")).checkpoint()
        larger = (
            both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct().checkpoint()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("low")).checkpoint()
        edges = (
            larger.join(least, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(least.select("u", F.col("low").alias("v")))
            .distinct().checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
