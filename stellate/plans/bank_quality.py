"""Bank data quality: rate loading, validation and quarantining loads.

Violations are computed as DataFrames before anything is written; the loads
then write only rows without a violation and set the others aside with their
reasons, so a bad row never reaches a clean table and never aborts the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.columns import parse_dotted_date
from stellate.operators.constraints import quarantine, union_violations
from stellate.operators.declared import check_table
from stellate.operators.latest import latest_per_key
from stellate.operators.rates import parse_rates
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import BANK_TABLES, DECLARED, read_tables

# Quotes come with their day as text.
NO_DATE = {"exchange_rates": (("type", "exchange_date", parse_dotted_date),)}


def _rate_quarantine(rates: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_rates(rates)
    known = currencies.select("currency_id").withColumn("_known", F.lit(True))
    tagged = parsed.join(known, "currency_id", "left").withColumn(
        "reason",
        F.when(F.col("rate_date").isNull(), F.lit("malformed_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_currency")),
    ).drop("_known")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def load_exchange_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean rate table keyed by (currency_id, exchange_date); malformed rows are quarantined.

    A row is good when its date is a real ``dd.MM.yyyy`` day and its currency
    exists; per key the quote with the greatest (sell, buy) is kept.
    """
    target = output_dir(spark, "load_exchange_rates", out)
    t = read_tables(spark, root, ["exchange_rates", "currencies"])
    good, bad = _rate_quarantine(t["exchange_rates"], t["currencies"])
    write_table(bad, f"{target}/quarantine")
    clean = latest_per_key(good, ["currency_id", "rate_date"], ["sell", "buy"], payload=[]).select(
        "currency_id", F.col("rate_date").alias("exchange_date"), "buy", "sell"
    )
    return write_table(clean, f"{target}/exchange_rates")


def bank_violations(t: dict[str, DataFrame], tables: list[str] | None = None) -> DataFrame:
    """Every violation of the bank tables' declared keys, lengths and references, or of ``tables`` only."""
    more = lambda name: tuple((rule, column, parse(column).isNull()) for rule, column, parse in NO_DATE.get(name, ()))
    return union_violations([check_table(t[name], DECLARED[name], t, more(name)) for name in tables or BANK_TABLES])


def validate_bank_tables(spark: SparkSession, root: str) -> DataFrame:
    """List every violation as (table_name, rule, column_name, row_key); nothing is raised."""
    return bank_violations(read_tables(spark, root, BANK_TABLES))


def load_bank_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw bank exports into typed tables, setting violating rows aside.

    Parents are loaded before children, and references are checked against
    the loaded parents, so that no loaded row refers to one that was set
    aside.  Of several quotes of a currency and day the greatest (sell, buy)
    is loaded.  Rows with a violation are written to quarantine with their
    reasons.  Returns one row per table with loaded and quarantined row counts.
    """
    target = output_dir(spark, "load_bank_tables", out)
    t = read_tables(spark, root, BANK_TABLES)
    summary = []
    for table in BANK_TABLES:
        found = write_table(bank_violations(t, [table]), f"{target}/_violations/{table}")
        good, bad = quarantine(t[table], found, DECLARED[table].row_key())
        if table == "exchange_rates":
            good = latest_per_key(good.withColumn("exchange_date", F.to_date("exchange_date", "dd.MM.yyyy")),
                                  ["currency_id", "exchange_date"], ["sell", "buy"])
        loaded = t[table] = write_table(good, f"{target}/{table}")
        held = write_table(bad, f"{target}/quarantine/{table}")
        summary.append((table, loaded.count(), held.count()))
    return spark.createDataFrame(summary, "table_name string, loaded_rows bigint, quarantined_rows bigint")
