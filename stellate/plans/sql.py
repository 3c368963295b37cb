"""Index of the reference SQL statements, by job name."""

from __future__ import annotations

from stellate.plans import bank_sql, forum_sql, warehouse_sql


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named like the raw tables."""
    out: dict[str, str] = {}
    for module in (bank_sql, forum_sql, warehouse_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
