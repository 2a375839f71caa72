"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.store import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in the edges (a, b); component is its least id.

    Each round gives every id the least label among its neighbours, then follows that
    label to its own label, which halves the remaining distance. Labels are written after
    each round, so nothing is recomputed when an executor is lost.
    """
    both = scratch.write(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = scratch.write(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels-0")
    rounds = 0
    while True:
        rounds += 1
        around = (both.join(labels, both.b == labels.id).groupBy("a")
                  .agg(F.min("component").alias("nearby")))
        nearer = labels.join(around, labels.id == around.a).select(
            "id", "component", F.least("component", "nearby").alias("nearer"))
        parents = labels.select(F.col("id").alias("parent"), F.col("component").alias("further"))
        jumped = nearer.join(parents, nearer.nearer == parents.parent).select(
            "id", F.least("nearer", "further").alias("component"),
            (F.least("nearer", "further") < F.col("component")).alias("changed"))
        labels = scratch.write(jumped, f"labels-{rounds}")
        if labels.where("changed").isEmpty():
            return labels.select("id", "component")
