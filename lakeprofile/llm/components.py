"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (id, component), from edges (a, b).

    Every round first ties all larger neighbours of a node to its smallest
    one, then each node's smaller neighbours, which halves the longest paths.
    It ends when the edges stay as they are, in a number of rounds that grows
    with the logarithm of the graph.  Nodes without an edge have no row.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    ends = stored(ends, "components")
    seen = None
    while True:
        both = ends.union(ends.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        ends = stored(small.where("a <> b").distinct(), "components")
        # Equal sums of hashes in two rounds mean equal edges.
        state = ends.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return ends.select(F.col("a").alias("id"), F.col("b").alias("component")).union(ends.select("b", "b").distinct())
        seen = state
