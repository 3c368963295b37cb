"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("members", "communities", "flairs", "posts", "comments", "votes", "subscriptions", "removals", "currencies", "exchange_rates",
          "holders", "cards", "accounts", "transactions", "nation")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in row)


def rows_of(spark_df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_sort_key)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_sort_key)


def assert_same(spark_df, con, sql, tolerance=1.5e-4):
    columns = spark_df.columns
    got, want = rows_of(spark_df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                if abs(a - b) > tolerance * max(1.0, 0 if abs(b) < 1e6 else abs(b) * 1e-10):
                    bad.append((c, g, w))
            elif a != b:
                bad.append((c, g, w))
        if len(bad) > 5:
            break
    assert not bad, f"mismatches (column, spark, duckdb): {bad[:5]}"
