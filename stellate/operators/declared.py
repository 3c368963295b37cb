"""Descriptions of tables, from which schemas, defaults, checks and deletes follow.

A :class:`Table` says once what a column holds, what it gets when an insert omits it, and what a row must keep to.  The
functions here turn it into a schema, a catalog table, complete rows, and the rows that break a rule.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from stellate.functions.columns import code_points, norm_key
from stellate.operators.constraints import VIOLATION_COLUMNS, check_primary_key, check_unique, union_violations

CASCADE, RESTRICT, CLEAR = "cascade", "restrict", "clear"
#: A default that stands for the time of the insert.
NOW = "localtimestamp()"


@dataclass(frozen=True)
class Field:
    """A column: its type, the SQL expression it gets when omitted, and its rules.

    ``length`` is the most code points; ``unique`` is 'exact', or 'folded' if case and trailing blanks don't tell values
    apart; ``check`` is an SQL condition that must not be false.
    """

    name: str
    kind: DataType
    default: str | None = None
    required: bool = False
    length: int | None = None
    unique: str | None = None
    check: str | None = None
    comment: str = ""


@dataclass(frozen=True)
class Reference:
    """``columns`` name the row of ``parent`` with the same ``keys``, NULL names none; ``on_delete`` is what becomes of them."""

    columns: tuple[str, ...]
    parent: str
    keys: tuple[str, ...]
    on_delete: str = RESTRICT


@dataclass(frozen=True)
class Table:
    """A table with the columns that identify a row.

    ``checked_key``: two different rows with one key are a violation.  ``padded``: trailing blanks don't count for a length.
    """

    name: str
    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    references: tuple[Reference, ...] = ()
    checked_key: bool = False
    padded: bool = False

    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.kind) for f in self.fields])

    def row_key(self) -> Column:
        """The key as text, its columns joined by ``|``."""
        return F.concat_ws("|", *[F.col(c).cast("string") for c in self.key])


def create_table(spark: SparkSession, table: Table, location: str, name: str | None = None) -> None:
    """Create an empty catalog table with the declared types, defaults and comments; one that exists stays as it is."""
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = [f"`{f.name}` {f.kind.simpleString()}" + (f" DEFAULT {f.default}" if f.default else "") + (f" COMMENT {quoted(f.comment)}" if f.comment else "") for f in table.fields]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name or table.name} ({', '.join(columns)}) USING parquet COMMENT {quoted(table.comment)} LOCATION {quoted(location)}")


def column_values(table: Table, given: Iterable[str], now: Column) -> dict[str, Column]:
    """Every column of the table: itself if it is given, also where it is NULL, else its default."""
    default = lambda f: now if f.default == NOW else F.expr(f.default or "NULL")
    return {f.name: (F.col(f.name) if f.name in given else default(f)).cast(f.kind) for f in table.fields}


def broken_rules(table: Table) -> list[tuple[str, str, Column]]:
    """(rule, column, condition) for each rule that a row can break by itself."""
    rules = [("not_null", f.name, F.col(f.name).isNull()) for f in table.fields if f.required]
    measured = lambda name: code_points(F.rtrim(name) if table.padded else F.col(name))
    rules += [("length", f.name, measured(f.name) > f.length) for f in table.fields if f.length]
    return rules + [("check", f.name, ~F.expr(f.check)) for f in table.fields if f.check]


def check_table(df: DataFrame, table: Table, parents: dict[str, DataFrame], more: tuple[tuple[str, str, Column], ...] = ()) -> DataFrame:
    """Every (table_name, rule, column_name, row_key) that ``df`` breaks of the declaration, and of ``more`` row rules.

    The rules of single rows and all references are tested in one scan: the rows, cut to the columns that references need,
    meet the keys of one parent after another, and only what is broken becomes rows of its own.
    """
    entry = lambda rule, column: F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
    rules = [*broken_rules(table), *more]
    needed = list(dict.fromkeys(c for r in table.references for c in r.columns))
    rows = df.select(table.row_key().alias("_row_key"), *needed, *[F.coalesce(broken, F.lit(False)).alias(f"_b{i}") for i, (_, _, broken) in enumerate(rules)])
    entries = [F.when(F.col(f"_b{i}"), entry(rule, column)) for i, (rule, column, _) in enumerate(rules)]
    for i, r in enumerate(table.references):
        keys = parents[r.parent].select(*[F.col(k).alias(f"_k{i}_{j}") for j, k in enumerate(r.keys)]).distinct()
        rows = rows.join(keys, [F.col(c) == F.col(f"_k{i}_{j}") for j, c in enumerate(r.columns)], "left")
        given = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in r.columns])
        entries.append(F.when(given & F.col(f"_k{i}_0").isNull(), entry("foreign_key", "|".join(r.columns))))
    parts = []
    if entries:
        found = rows.select("_row_key", F.explode(F.array_compact(F.array(*entries))).alias("e"))
        parts.append(found.select(F.lit(table.name).alias("table_name"), "e.rule", "e.column_name", F.col("_row_key").alias("row_key")).select(*VIOLATION_COLUMNS))
    for f in table.fields:
        if f.unique:
            parts.append(check_unique(df, table.name, f.name, table.row_key(), normalise=norm_key if f.unique == "folded" else None))
    if table.checked_key:
        parts.append(check_primary_key(df, table.name, list(table.key), table.row_key()))
    return union_violations(parts)
