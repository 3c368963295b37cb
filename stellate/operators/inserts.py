"""Inserts into a table by its declared rules, which a rerun does not repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.declared import CLEAR, Table, broken_rules, column_values
from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import write_table


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows appended to ``path`` so far; none before the first append."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_numbered(requests: DataFrame, request_id: str, key: str, existing: DataFrame, columns: dict[str, Column],
                    path: str) -> DataFrame:
    """Append ``requests`` as rows of ``columns`` under new ids ``key``; return the rows that these requests have now.

    Ids follow the greatest one in ``existing`` and in the rows appended before, in the order of ``request_id``.  That
    column is kept beside the row, and a request that has its row already gets no second one.
    """
    spark = requests.sparkSession
    shape = requests.select(F.lit(0).cast("long").alias(key), request_id, *[c.alias(n) for n, c in columns.items() if n != request_id]).schema
    done = read_appended(spark, path, shape)
    last = max(existing.agg(F.max(key)).first()[0] or 0, done.agg(F.max(key)).first()[0] or 0)
    fresh = requests.join(done.select(request_id), request_id, "left_anti")
    numbered = assign_dense_keys(fresh, [request_id], key, start=last + 1)
    rows = numbered.select(key, request_id, *[c.alias(n) for n, c in columns.items() if n != request_id])
    rows.write.mode("append").parquet(path)
    return read_appended(spark, path, shape).join(requests.select(request_id), request_id, "left_semi").select(*shape.fieldNames())


def check_requests(requests: DataFrame, table: Table, parents: dict[str, DataFrame], path: str) -> DataFrame:
    """``requests`` with ``violation``: the first of not_null, length, check and foreign_key that a request breaks, or NULL.

    Only the columns that the requests give are checked, their references against ``parents``.  A reference may be NULL
    only if a delete of its parent would clear it.  The result is written.
    """
    tagged, missing = requests, F.lit(False)
    given = [r for r in table.references if r.parent in parents and set(r.columns) <= set(requests.columns)]
    for i, r in enumerate(given):
        known = parents[r.parent].select(*[F.col(k).alias(f"_k{i}_{j}") for j, k in enumerate(r.keys)]).distinct()
        tagged = tagged.join(known, [F.col(c) == F.col(f"_k{i}_{j}") for j, c in enumerate(r.columns)], "left")
        empty = F.lit(r.on_delete == CLEAR) & F.col(r.columns[0]).isNull()
        missing = missing | (F.col(f"_k{i}_0").isNull() & ~empty)
    broken = [F.when(rule, F.lit(name)) for name, column, rule in broken_rules(table) if column in requests.columns]
    return write_table(tagged.select(*requests.columns, F.coalesce(*broken, F.when(missing, F.lit("foreign_key"))).alias("violation")), path)


def insert_rows(requests: DataFrame, request_id: str, table: Table, tables: dict[str, DataFrame], target: str, now: Column) -> DataFrame:
    """Insert ``requests`` into ``table`` by its declaration: new ids, defaults for omitted columns, and the declared checks.

    ``tables`` holds the table itself and those it refers to.  Returns one row per request: ``request_id``, the columns of
    its new row, and ``violation``, the rule that kept it out.  A request that breaks a rule harms no other; refused ones
    are also written to ``target``, the new rows appended there.  A rerun with the same ``target`` inserts nothing twice.
    """
    (key,) = table.key
    checked = check_requests(requests, table, tables, f"{target}/_checked_{table.name}")
    refused = write_table(checked.where("violation IS NOT NULL"), f"{target}/{table.name}_refused")
    values = {n: c for n, c in column_values(table, requests.columns, now).items() if n != key}
    rows = append_numbered(checked.where("violation IS NULL"), request_id, key, tables[table.name], values, f"{target}/{table.name}_appended")
    return rows.withColumn("violation", F.lit(None).cast("string")).unionByName(refused.select(request_id, "violation"), allowMissingColumns=True)
