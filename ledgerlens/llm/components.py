"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``id, component`` for every id in ``edges`` (columns ``a, b``, any order).

    ``component`` is the smallest id that is connected. Each pass links the neighbours of every
    id to the smallest one, first those above the id and then those below, until each id is
    linked to its component alone. A pass is written to the shared folder, so a lost executor
    costs no more than that pass.
    """
    spark = edges.sparkSession
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = write_table(spark, edges.where("a != b").select(high, low).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        above = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = above.groupBy("a").agg(F.min("b").alias("root"))
        below = above.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = write_table(spark, below.union(smallest).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = links.select(F.col("b").alias("id")).distinct()
            return links.toDF("id", "component").union(roots.select("id", F.col("id").alias("component")))
