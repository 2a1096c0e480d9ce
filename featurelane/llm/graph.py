"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import saved_in_loop


def _rank(node: str, turn: int):
    """The order in which nodes win: by id at first, then by a new random order each turn."""
    return F.col(node) if turn < 2 else F.xxhash64(F.col(node), F.lit(turn))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (a, b): one row (node, component) each.

    ``component`` is the smallest node of the component. Each turn every node
    joins the first of itself and its neighbours in some order, the edges are
    drawn anew between the nodes that were joined, and loops and repeats go. The
    order changes at random, so the number of edges falls by a steady factor
    whatever the graph looks like. Rows with a null or equal ends link nothing.
    """
    edges = saved_in_loop(edges.select("a", "b").where("a <> b").distinct())
    labels = saved_in_loop(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("component", F.col("node")))
    turn = 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (both.withColumn("other", F.struct(_rank("b", turn).alias("rank"), F.col("b").alias("id")))
                  .groupBy("a").agg(F.min("other").alias("other"))
                  .select(F.col("a").alias("old"),
                          F.when(F.col("other.rank") < _rank("a", turn), F.col("other.id"))
                          .otherwise(F.col("a")).alias("new")))
        joined = saved_in_loop(joined.where("old <> new"))
        renamed = edges
        for end in ("a", "b"):
            renamed = (renamed.join(joined.withColumnRenamed("old", end), end, "left")
                       .withColumn(end, F.coalesce("new", end)).drop("new"))
        edges = saved_in_loop(renamed.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                              .distinct())
        labels = saved_in_loop(labels.join(joined, labels["component"] == joined["old"], "left")
                               .select("node", F.coalesce("new", "component").alias("component")))
        turn += 1
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(saved_in_loop(smallest), "component").select("node", F.col("smallest").alias("component"))
