"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in
    ``links`` (a, b).

    In each round an id takes the smallest label among its neighbours, and then
    the label of that label, until the two ends of every link agree. Labels
    stay in tables; a link table without rows gives none.
    """
    links = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .withColumnRenamed("a", "id"), "labels")
    while True:
        ends = links.join(labels, links["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("_near"))
        lower = labels.join(ends, labels["id"] == ends["a"]).select("id", F.least("component", "_near").alias("_label"), "component")
        of_label = labels.select(F.col("id").alias("_label"), F.col("component").alias("_next"))
        moved = stored(lower.join(of_label, "_label").select(
            "id", F.least("_label", "_next").alias("_new"), "component"), "labels")
        labels = moved.select("id", F.col("_new").alias("component"))
        if moved.where("_new <> component").isEmpty():
            return labels
