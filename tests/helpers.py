"""Write small hand-built tables into a folder laid out like an export."""

from __future__ import annotations

from stellate.sources.tables import RAW_SCHEMAS


def write_export(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
