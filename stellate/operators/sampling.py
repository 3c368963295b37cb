"""Repeatable random samples of a fixed size from every group of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, groups: list[str], key: list[str], n: int, seed: int = 0, draw: str = "draw") -> DataFrame:
    """``n`` rows of each group of ``df``, all if it has fewer, numbered from 1 in the order in which they were drawn.

    The rows with the smallest hashes of ``key`` and ``seed`` are drawn, so the sample depends neither on how the table is
    split nor on other groups.  ``key`` tells the rows of a group apart.  Spark cuts each task's rows to ``n`` a group
    before it moves them, so a busy group is never sorted as a whole.
    """
    order = Window.partitionBy(*groups).orderBy(F.xxhash64(*key, F.lit(seed)), *key)
    return df.withColumn(draw, F.row_number().over(order)).where(F.col(draw) <= n)
