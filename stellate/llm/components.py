"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.sources.storage import output_dir, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), two longs; the root is the component's smallest node.

    Each step hangs a node's neighbours on the smallest of them, larger ones first and then smaller ones, until every
    component is a star.  Neighbours are never gathered: a step takes a minimum and joins it back.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Rows (a, b) become (b, smallest neighbour of a or a itself)."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    spark = edges.sparkSession
    step = lambda e: write_table(e.where("a != b").distinct(), output_dir(spark, "components"))
    state, stars = None, step(edges.select("a", "b"))
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        small = hang(down)
        stars = step(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))))
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
