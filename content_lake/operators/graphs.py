"""Connected components of a link table, with labels that jump instead of walking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node in ``links``.

    ``links`` is a written table of undirected edges (a, b); nodes may be of any type that has
    an order. In each step a node takes the smallest label around it, passes it to the node it
    was labelled with before, and then takes over its label's label. A chain therefore closes
    in a number of steps that grows with the logarithm of its length. The loop ends when a step
    changes no label. Only that count reaches the driver; labels are written in each step, so
    lineage stays short.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    loops = links.select(F.explode(F.array("a", "b")).alias("a")).distinct().select("a", F.col("a").alias("b"))
    around = written(both.where("a <> b").union(loops), "component_edges")
    labels = loops.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nobody = F.lit(None).cast(links.schema["a"].dataType)
    while True:
        seen = (
            around.join(labels, around["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("best"), F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("old"))
        )
        told = (
            seen.select("old", F.explode(F.array(
                F.struct(F.col("a").alias("node"), "best", F.col("old").alias("before")),
                F.struct(F.col("old").alias("node"), "best", nobody.alias("before")),
            )).alias("m"))
            .groupBy(F.col("m.node").alias("node"))
            .agg(F.min("m.best").alias("component"), F.max("m.before").alias("before"))
        )
        told = written(told, "component_labels")
        target = told.select(F.col("node").alias("component"), F.col("component").alias("further"))
        changed = Observation()
        labels = written(
            told.join(target, "component")
            .observe(changed, F.count(F.when(F.col("further") != F.col("before"), 1)).alias("labels"))
            .select("node", F.col("further").alias("component")),
            "component_labels",
        )
        if not changed.get["labels"]:
            return labels
