"""Mixed batches of delete requests across the forum, carried out by the declared references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.changes import update_from
from stellate.operators.references import delete_rows
from stellate.plans.common import ts_lit
from stellate.plans.forum import _deleted_status, scores_without_members
from stellate.plans.votes import members_comment_votes, members_post_votes
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import DECLARED, read_tables

TABLES = ("members", "communities", "flairs", "posts", "comments", "votes", "subscriptions")


def carry_out_deletions(spark: SparkSession, root: str, cutoff: str = "2024-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Delete what moderators asked to remove, posts from before ``cutoff`` and members who left, in one batch.

    A community with flairs that stay and a member whose posts or comments stay are refused.  Returns (table_name,
    row_key, outcome) for every row that was deleted, refused, or cleared of its flair.  All seven tables are written;
    posts and comments that lost a current vote get the sum of the others as their score.
    """
    target = output_dir(spark, "carry_out_deletions", out)
    t = read_tables(spark, root, [*TABLES, "removals"])
    removals = t.pop("removals")
    requests = {
        "flairs": removals.where("flair_id IS NOT NULL").select("flair_id"),
        "communities": removals.where("flair_id IS NULL").select("community_id"),
        "posts": t["posts"].where(F.col("created_at") < ts_lit(cutoff)).select("post_id"),
        "members": _deleted_status(t["members"]),
    }
    done = delete_rows(t, DECLARED, requests, f"{target}/_kept")

    kept = {name: spark.read.schema(t[name].schema).parquet(f"{target}/_kept/{name}") for name in TABLES}
    for name, votes, keys in (("posts", members_post_votes, ["post_id"]), ("comments", members_comment_votes, ["post_id", "seq"])):
        scores = scores_without_members(votes(t["votes"], t["members"]), done.deleted["members"], keys)
        kept[name] = update_from(kept[name], scores, keys, {"score": "score"})
    for name in TABLES:
        write_table(kept[name].select(*t[name].columns), f"{target}/{name}")
    parts = [rows.select(F.lit(name).alias("table_name"), DECLARED[name].row_key().alias("row_key"), F.lit(outcome).alias("outcome"))
             for outcome, found in (("deleted", done.deleted), ("refused", done.refused), ("cleared", done.cleared)) for name, rows in found.items()]
    return write_table(reduce(DataFrame.unionByName, parts), f"{target}/_report")
