"""Set-based table changes: deletes, cascades, NULL-setting, updates through a join, upserts.

Parquet tables have no row-level DML, so each change takes DataFrames and
returns the new table as a DataFrame; the caller writes it to a new location.
Deletes are anti joins, restrictions semi joins and cascades a sequence of
anti joins in topological order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.latest import latest_per_key


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column], flag: str | None = None) -> DataFrame:
    """``UPDATE df SET col = value WHERE predicate``; an unknown result keeps the row as it is.

    ``flag`` (if given) names a boolean column telling which rows were updated.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, assignments[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) if f.name in assignments else F.col(f.name)
            for f in df.schema]
    return df.select(*cols, *([hit.alias(flag)] if flag else []))


def delete_keys(df: DataFrame, doomed: DataFrame, cols: list[str], doomed_cols: list[str] | None = None) -> DataFrame:
    """Remove rows of ``df`` whose ``cols`` match a row of ``doomed`` (cascade or direct delete)."""
    keys = doomed.select(*[F.col(d).alias(c) for d, c in zip(doomed_cols or cols, cols)])
    return df.join(keys, cols, "left_anti")


def set_null_where(df: DataFrame, column: str, doomed: DataFrame, doomed_col: str, flag: str | None = None) -> DataFrame:
    """Clear ``column`` where its value is a doomed parent key (ON DELETE SET NULL)."""
    keys = doomed.select(F.col(doomed_col).alias("_dk")).distinct().withColumn("_doomed", F.lit(True))
    joined = df.join(keys, F.col(column) == F.col("_dk"), "left")
    hit = F.coalesce(F.col("_doomed"), F.lit(False))
    out = joined.withColumn(column, F.when(hit, F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)))
    if flag:
        out = out.withColumn(flag, hit)
    return out.drop("_dk", "_doomed")


def update_from(target: DataFrame, source: DataFrame, keys: list[str], assignments: dict[str, str],
                flag: str | None = None) -> DataFrame:
    """``UPDATE target SET col = source.value FROM source WHERE keys match``.

    ``source`` must hold at most one row per key.  Unmatched rows keep their
    values; ``flag`` (if given) names a boolean column telling which rows matched.
    """
    src = source.select(*keys, *[F.col(v).alias(f"_new_{c}") for c, v in assignments.items()]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(src, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in assignments:
            cols.append(F.when(hit, F.col(f"_new_{c}").cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if flag:
        cols.append(hit.alias(flag))
    return joined.select(*cols)


def upsert(current: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Insert or replace rows by ``keys``; per key the row with the greatest ``order_by`` wins.

    Stored and incoming rows compete on the same ordering, so an incoming
    row older than the stored one does not replace it, and merging batches in
    any split gives the same table as merging everything at once.
    """
    both = current.unionByName(changes.select(*current.columns))
    return latest_per_key(both, keys, order_by).select(*current.columns)
