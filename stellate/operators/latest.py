"""Keep one row per key: the greatest by an ordering.

``max(struct(order..., payload...))`` is an ordinary aggregate, so Spark
combines it map-side before the shuffle and never gathers a key's rows into a
list; a hot key costs one partial aggregate per task, not one huge group.
Identical copies of a row give the same maximum, so they need no separate
de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` (NULL lowest), with ``payload`` columns."""
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + payload])
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order_by + payload]
    )
