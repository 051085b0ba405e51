"""Connected components of a large graph by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tables


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``.

    ``component`` is the smallest id reachable. Every round each node takes
    the smallest label among its neighbours' and then that label's own label,
    so labels travel twice as far each time. Labels are stored every round.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    links = tables.stored(links, "links")
    labels = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "id")
    labels = tables.stored(labels, "labels")
    while True:
        near = (
            links.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = tables.stored(
            labels.join(near, "id").join(jump, "near")
            .select("id", F.least("component", "far").alias("component"), (F.col("far") < F.col("component")).alias("moved")),
            "labels",
        )
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels
