"""Country indicators: a wide country-by-year sheet turned into ranked long rows.

The wide table has one text column per year, as a spreadsheet export does;
``unpivot`` turns it into (country, year, value) rows, ``try_cast`` reads the
text as a number (a missing-value marker becomes NULL), and ``rank`` orders the
countries within each year, highest value first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def indicator_ranks(wide: DataFrame, country_col: str, year_cols: list[str]) -> DataFrame:
    """(country, year, value, rank) from a wide table whose ``year_cols`` end in the four-digit year."""
    long = wide.unpivot([country_col], year_cols, "_label", "_raw")
    rows = long.select(
        F.col(country_col).alias("country"),
        F.regexp_extract("_label", r"(\d{4})$", 1).cast("int").alias("year"),
        F.expr("try_cast(_raw AS double)").alias("value"),
    )
    by_year = Window.partitionBy("year").orderBy(F.col("value").desc_nulls_last())
    return rows.withColumn("rank", F.when(F.col("value").isNotNull(), F.rank().over(by_year)).cast("int"))
