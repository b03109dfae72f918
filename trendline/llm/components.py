"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (``a``, ``b``); nodes joined
    by a path share a label, the smallest node among them.

    Each turn takes the smallest label among the neighbours and then that
    label's own label, so a path's length halves about every turn.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("label"), F.lit(True).alias("moved"))
    labels = staged(labels, "labels")
    while not labels.where("moved").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("at"))
        heads = labels.select(F.col("node").alias("at"), F.col("label").alias("head"))
        labels = staged(lower.join(heads, "at").select(
            "node", F.least("at", "head").alias("label"), (F.least("at", "head") < F.col("was")).alias("moved")), "labels")
    return labels.select("node", "label")
