"""Dense, stable surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Instead the order columns are cut into ranges at sampled boundaries, the
rows of each range are counted, and each row is numbered within its range after
the rows of the ranges before.  The sample is drawn by the values themselves, so
equal input gives equal keys however it is partitioned or recomputed, and
nothing has to be written before the numbers are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows meant for a range, the most ranges, and sampled rows for each range.
RANGE_ROWS = 100_000
MOST_RANGES = 4096
SAMPLES = 32


def _with_range(df: DataFrame, order_by: list[str], total: int, ranges: int) -> DataFrame:
    """Adds ``_range``: how many of the sampled boundaries are not above the row, found by halving their sorted list."""
    drawn = F.pmod(F.xxhash64(*order_by), F.lit(total)) < SAMPLES * ranges
    sample = df.where(drawn).agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_s"))
    # One row with at most MOST_RANGES boundaries.
    cuts = sample.select(F.transform(F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("_s", F.floor(i * F.size("_s") / ranges).cast("int"))).alias("_cuts"))
    ranged = df.join(F.broadcast(cuts)).withColumns({"_row": F.struct(*order_by), "_range": F.lit(0)})
    for step in reversed([1 << i for i in range((ranges - 1).bit_length())]):
        up = F.coalesce(F.get("_cuts", F.col("_range") + (step - 1)) <= F.col("_row"), F.lit(False))
        ranged = ranged.withColumn("_range", F.col("_range") + F.when(up, step).otherwise(0))
    return ranged.drop("_cuts", "_row")


def assign_dense_keys(df: DataFrame, order_by: list[str], key: str, start: int = 1, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ascending ``order_by`` order, NULL first.

    ``order_by`` must identify rows uniquely for the numbering to be repeatable.
    The result has ``key`` first, then the columns of ``df``, which is read
    several times: write it first if it is costly to compute.
    """
    total = df.count()
    ranges = min(MOST_RANGES, -(-total // range_rows))
    within = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    if ranges <= 1:
        numbered = df.withColumn("_range", F.lit(0)).withColumn("_before", F.lit(0))
    else:
        ranged = _with_range(df, order_by, total, ranges)
        counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
        numbered = ranged.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(key, (F.col("_before") + F.row_number().over(within) + F.lit(start - 1)).cast("long")).select(key, *df.columns)
