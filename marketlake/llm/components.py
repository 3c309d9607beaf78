"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.llm.tables import stored


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang each node's neighbours onto the smallest node it sees.

    The large star moves neighbours above the node, the small star those below it.
    """
    if small:
        seen = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        seen = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    least = seen.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("low", "node"))
    hung = seen.join(least, "node")
    moved = hung.select(F.col("near").alias("a"), F.col("low").alias("b"))
    if small:
        moved = moved.union(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        moved = moved.where(F.col("near") > F.col("node"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)``: returns ``(node, root)``, root being the component's smallest node.

    Alternates large and small stars until the edge set stops changing, which
    takes a number of rounds logarithmic in the longest path.  Roots themselves
    and nodes without edges have no row.  Self-loops and repeated edges are
    ignored; an empty edge table gives an empty result.
    """
    now = stored(edges.select("a", "b").where("a != b").distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = stored(_star(_star(now, small=False), small=True), "components")
