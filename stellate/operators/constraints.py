"""Whole-table constraint checks that return violations instead of raising.

Each check returns rows ``(table_name, rule, column_name, row_key)``.  Checks
are set-based: a uniqueness test is a grouped count (combined map-side) joined
back with a semi join, a reference test is an anti join, so none of them
gathers a group's rows into one place.  A caller that must reject bad rows
before writing unions the violations, anti-joins them away from the input and
writes only what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.columns import code_points

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _violations(rows: DataFrame, table: str, rule: str, column: str, row_key: Column) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        row_key.cast("string").alias("row_key"),
    )


def union_violations(parts: list[DataFrame]) -> DataFrame:
    """Union violation frames; identical violations (from repeated rows) count once."""
    return reduce(DataFrame.unionByName, parts).distinct()


def check_not_null(df: DataFrame, table: str, columns: list[str], row_key: Column) -> DataFrame:
    return union_violations(
        [_violations(df.where(F.col(c).isNull()), table, "not_null", c, row_key) for c in columns]
    )


def check_length(df: DataFrame, table: str, limits: dict[str, int], row_key: Column,
                 ignore_trailing_blanks: bool = False) -> DataFrame:
    """Values longer than their limit, counted in code points."""
    parts = []
    for column, limit in limits.items():
        value = F.rtrim(F.col(column)) if ignore_trailing_blanks else F.col(column)
        parts.append(_violations(df.where(code_points(value) > limit), table, "length", column, row_key))
    return union_violations(parts)


def check_unique(df: DataFrame, table: str, column: str, row_key: Column, normalise=None,
                 rule: str = "unique") -> DataFrame:
    """Every row whose (normalised) value is shared with a different row."""
    key = normalise(F.col(column)) if normalise else F.col(column)
    keyed = df.select(key.alias("_u"), row_key.cast("string").alias("_rk")).where(F.col("_u").isNotNull())
    shared = keyed.groupBy("_u").agg(F.countDistinct("_rk").alias("_n")).where(F.col("_n") > 1)
    hit = keyed.join(shared.select("_u"), "_u", "left_semi")
    return _violations(hit, table, rule, column, F.col("_rk")).distinct()


def check_primary_key(df: DataFrame, table: str, keys: list[str], row_key: Column,
                      column_name: str | None = None) -> DataFrame:
    """Keys carried by more than one distinct row (identical repeats are not a violation).

    The least and greatest whole row per key are both ordinary aggregates, so
    the test needs one shuffle and no distinct over the full table.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    spread = df.groupBy(*keys).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    clash = spread.where(~(F.col("_lo") == F.col("_hi")))
    return _violations(clash, table, "primary_key", column_name or "|".join(keys), row_key)


def check_null_key(df: DataFrame, table: str, keys: list[str], row_key: Column) -> DataFrame:
    nulls = df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
    return _violations(nulls, table, "primary_key", "|".join(keys), row_key)


def check_predicate(df: DataFrame, table: str, column: str, predicate: Column, row_key: Column,
                    rule: str = "check") -> DataFrame:
    """Rows where ``predicate`` is false; an unknown (NULL) result passes, as a CHECK constraint does."""
    return _violations(df.where(~F.coalesce(predicate, F.lit(True))), table, rule, column, row_key)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str],
                      table: str, row_key: Column, column_name: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row; a NULL reference passes."""
    refs = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols]))
    parent_keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    orphans = refs.join(parent_keys, child_cols, "left_anti")
    return _violations(orphans, table, "foreign_key", column_name or "|".join(child_cols), row_key)


def quarantine(df: DataFrame, violations: DataFrame, row_key: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no violation and rows with one, the latter with their reasons."""
    keyed = df.withColumn("_rk", row_key.cast("string"))
    bad_keys = violations.select(F.col("row_key").alias("_rk"), "rule", "column_name")
    good = keyed.join(bad_keys.select("_rk").distinct(), "_rk", "left_anti").drop("_rk")
    reasons = bad_keys.groupBy("_rk").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("reasons")
    )
    bad = keyed.join(reasons, "_rk", "inner").drop("_rk")
    return good, bad
