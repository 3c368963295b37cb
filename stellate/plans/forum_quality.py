"""Forum data quality: validation against declared keys, lengths, value rules and
references, and a load that sets violating rows aside.

All checks are whole-table joins and aggregates; violations come back as
rows, never as exceptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.operators.constraints import quarantine, union_violations
from stellate.operators.declared import check_table
from stellate.plans.forum import deduplicated_comments
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import DECLARED, FORUM_TABLES, read_tables


def forum_violations(t: dict[str, DataFrame], tables: list[str] | None = None) -> DataFrame:
    """Every violation of the forum tables' declared keys, lengths, values and references, or of ``tables`` only."""
    return union_violations([check_table(t[name], DECLARED[name], t) for name in tables or FORUM_TABLES])


def validate_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every violation as (table_name, rule, column_name, row_key); nothing is raised."""
    return forum_violations(read_tables(spark, root, FORUM_TABLES))


def load_forum_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw forum exports into typed tables, setting violating rows aside.

    Repeated deliveries collapse first: votes to one row per vote_id, comments
    to the latest version of each key (earlier versions are kept aside as
    superseded).  The rows that are left are checked, parents before children
    and references against the loaded parents, so that no loaded row refers to
    one that was set aside.  Rows with a violation are written to quarantine
    with their reasons.  Returns one row per table with loaded and quarantined
    counts.
    """
    target = output_dir(spark, "load_forum_tables", out)
    t = read_tables(spark, root, FORUM_TABLES)
    latest = deduplicated_comments(t["comments"])
    superseded = t["comments"].distinct().exceptAll(latest)
    write_table(superseded, f"{target}/quarantine/comments_superseded")
    staged = dict(t)
    staged["comments"] = latest
    staged["votes"] = t["votes"].dropDuplicates(["vote_id"])
    summary = []
    for table in FORUM_TABLES:
        found = write_table(forum_violations(staged, [table]), f"{target}/_violations/{table}")
        good, bad = quarantine(staged[table], found, DECLARED[table].row_key())
        staged[table] = write_table(good, f"{target}/{table}")
        held = write_table(bad, f"{target}/quarantine/{table}").count()
        summary.append((table, staged[table].count(), held))
    return spark.createDataFrame(summary, "table_name string, loaded_rows bigint, quarantined_rows bigint")
