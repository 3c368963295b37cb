"""Star-schema load of the forum: a calendar, five keyed dimensions and three facts.

Surrogate keys are dense from 1 in natural-key order (see
:mod:`stellate.operators.identity`), so a reload of equal input writes equal
tables.  Facts look their keys up in the written dimensions.  The joins are
ordered so that the vote-sized inputs are shuffled as few times as possible:
posts are first enriched with their community and flair keys (a posts-sized
join), then each vote frame joins that enriched post dimension once and the
user dimension once.  Vote-level aggregates (current vote per key, per-day
counts) are combined map-side before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.columns import date_key
from stellate.operators.identity import assign_dense_keys
from stellate.operators.latest import latest_per_key
from stellate.plans.common import run_concurrently
from stellate.plans.forum import deduplicated_comments
from stellate.plans.votes import COMMENT_KEY, ORDER, POST_KEY, comment_requests, post_requests, valid_value
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import FORUM_TABLES, read_tables

DIMENSIONS = ("dim_date", "dim_user", "dim_sub", "dim_flair", "dim_post", "dim_comment")
FACTS = ("fact_post_vote", "fact_comment_vote", "fact_post_daily")


# ---------------------------------------------------------------- calendar

def activity_bounds(t: dict[str, DataFrame]) -> tuple[str, str]:
    """January 1 of the earliest and December 31 of the latest year of forum activity."""
    years = (
        t["posts"].select(F.year("created_at").alias("y"))
        .unionByName(t["comments"].select(F.year("created_at").alias("y")))
        .unionByName(t["votes"].select(F.year("voted_at").alias("y")))
        .agg(F.min("y"), F.max("y")).first()
    )
    if years[0] is None:  # a forum without activity has an empty calendar
        return "1970-01-02", "1970-01-01"
    return f"{years[0]:04d}-01-01", f"{years[1]:04d}-12-31"


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when ``end`` precedes ``start``.

    The days are generated by ``spark.range``, so a long calendar is spread
    over tasks like any other table.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (last - first).days + 1
    d = spark.range(0, max(days, 0)).select(F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_value"))
    return d.select(
        date_key("date_value").alias("date_key"), "date_value",
        F.year("date_value").alias("year"), F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
    )


# ---------------------------------------------------------------- dimensions

def dimension_source(name: str, t: dict[str, DataFrame]) -> tuple[DataFrame, list[str], str]:
    """A dimension's rows, their natural key and the name of the surrogate key."""
    if name == "dim_user":
        return t["members"].select("member_id", "username", "status"), ["member_id"], "user_key"
    if name == "dim_sub":
        return t["communities"].select("community_id", "name", "is_private"), ["community_id"], "sub_key"
    if name == "dim_flair":
        return t["flairs"].select("flair_id", "community_id", "text"), ["flair_id"], "flair_key"
    if name == "dim_post":
        return t["posts"].select("post_id", "title", "type", date_key("created_at").alias("created_date_key"),
                                 "member_id", "community_id", "flair_id"), ["post_id"], "post_key"
    if name == "dim_comment":
        return deduplicated_comments(t["comments"]).select(
            "post_id", "seq", "member_id", date_key("created_at").alias("created_date_key")), ["post_id", "seq"], "comment_key"
    raise ValueError(name)


def build_dimension(name: str, t: dict[str, DataFrame], target: str) -> DataFrame:
    """Build and write one keyed dimension from the raw tables."""
    return write_table(assign_dense_keys(*dimension_source(name, t)), f"{target}/{name}")


def extended_dimension(name: str, t: dict[str, DataFrame], known: DataFrame | None) -> DataFrame:
    """A dimension whose rows keep the surrogate keys they have in ``known``; new ones are numbered after them."""
    rows, natural, key = dimension_source(name, t)
    if known is None:
        return assign_dense_keys(rows, natural, key)
    keys = known.select(key, *natural)
    last = keys.agg(F.max(key)).first()[0] or 0
    new = assign_dense_keys(rows.join(keys, natural, "left_anti"), natural, key, start=last + 1)
    return new.unionByName(rows.join(keys, natural))


def build_dimensions(spark: SparkSession, t: dict[str, DataFrame], target: str, start: str | None = None,
                     end: str | None = None, names=DIMENSIONS) -> dict[str, DataFrame]:
    """Write the named dimensions under ``target``.

    The dimensions do not depend on each other, so they are submitted as
    concurrent Spark jobs; the scheduler interleaves their tasks on the same
    executors instead of running the small jobs one after another.
    """
    if "dim_date" in names and (start is None or end is None):
        lo, hi = activity_bounds(t)
        start, end = start or lo, end or hi

    def one(name: str) -> DataFrame:
        if name == "dim_date":
            return write_table(calendar(spark, start, end), f"{target}/dim_date")
        return build_dimension(name, t, target)

    return run_concurrently(one, names)


def _enriched_posts(dims: dict[str, DataFrame], need_author: bool) -> DataFrame:
    """Posts with community key (community must exist), flair key (NULL if none) and, optionally, author key."""
    posts = dims["dim_post"].join(dims["dim_sub"].select("community_id", "sub_key"), "community_id", "inner").join(
        dims["dim_flair"].select("flair_id", "flair_key"), "flair_id", "left"
    )
    if need_author:
        posts = posts.join(dims["dim_user"].select("member_id", "user_key"), "member_id", "inner")
    return posts


# ---------------------------------------------------------------- facts

def fact_post_vote_rows(t: dict[str, DataFrame], dims: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per current post vote whose voter and post exist and whose post's community exists, with the columns ``keep``."""
    latest = latest_per_key(post_requests(t["votes"]).where(valid_value()), POST_KEY, ORDER, ["value"])
    voters = latest.join(dims["dim_user"].select("member_id", "user_key"), "member_id", "inner")
    posts = _enriched_posts(dims, need_author=False).select("post_id", "post_key", "sub_key", "flair_key")
    rows = voters.join(posts, "post_id", "inner")
    return rows.select(
        date_key("voted_at").alias("date_key"), "user_key", "sub_key", "post_key", "flair_key",
        F.col("value").cast("smallint").alias("vote_value"), F.lit(1).alias("vote_count"), *keep,
    )


def fact_comment_vote_rows(t: dict[str, DataFrame], dims: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per current comment vote whose voter and comment exist and whose post and community exist, with the columns ``keep``."""
    latest = latest_per_key(comment_requests(t["votes"]).where(valid_value()), COMMENT_KEY, ORDER, ["value"])
    rows = (
        latest.join(dims["dim_user"].select("member_id", "user_key"), "member_id", "inner")
        .join(dims["dim_comment"].select("post_id", "seq", "comment_key"), ["post_id", "seq"], "inner")
        .join(_enriched_posts(dims, need_author=False).select("post_id", "post_key", "sub_key"), "post_id", "inner")
    )
    return rows.select(
        date_key("voted_at").alias("date_key"), "user_key", "sub_key", "post_key", "comment_key",
        F.col("value").cast("smallint").alias("vote_value"), F.lit(1).alias("vote_count"), *keep,
    )


def fact_post_daily_rows(t: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per post with a known author and community, on its creation day.

    post_score is the refreshed score (sum of current votes for touched posts,
    else the stored score); comment_count and vote_count cover the creation
    day only.  Comment and vote events are first counted per (post, day),
    then joined once to the posts and folded per post.
    """
    current = (
        latest_per_key(post_requests(t["votes"]).where(valid_value()), POST_KEY, ORDER, ["value"])
        .join(dims["dim_user"].select("member_id"), "member_id", "left_semi")
    )
    comments = dims["dim_comment"].select("post_id", F.col("created_date_key").alias("day"),
                                          F.lit(1).alias("_c"), F.lit(0).alias("_v"), F.lit(0).alias("_val"))
    votes = current.select("post_id", date_key("voted_at").alias("day"), F.lit(0).alias("_c"), F.lit(1).alias("_v"),
                           F.col("value").cast("int").alias("_val"))
    per_day = comments.unionByName(votes).groupBy("post_id", "day").agg(
        F.sum("_c").alias("_c"), F.sum("_v").alias("_v"), F.sum("_val").alias("_val"))
    posts = _enriched_posts(dims, need_author=True).join(t["posts"].select("post_id", "score"), "post_id", "inner")
    joined = posts.join(per_day, "post_id", "left")
    same_day = F.col("day") == F.col("created_date_key")
    folded = joined.groupBy("post_id", "post_key", "sub_key", "user_key", "flair_key", "created_date_key", "score").agg(
        F.sum(F.when(same_day, F.col("_c"))).alias("_cc"),
        F.sum(F.when(same_day, F.col("_v"))).alias("_vc"),
        F.sum("_v").alias("_votes"), F.sum("_val").alias("_sum"),
    )
    touched = F.coalesce(F.col("_votes"), F.lit(0)) > 0
    return folded.select(
        F.col("created_date_key").alias("date_key"), "sub_key", "post_key", "user_key", "flair_key",
        F.when(touched, F.col("_sum")).otherwise(F.col("score")).cast("int").alias("post_score"),
        F.coalesce(F.col("_cc"), F.lit(0)).cast("int").alias("comment_count"),
        F.coalesce(F.col("_vc"), F.lit(0)).cast("int").alias("vote_count"),
    )


FACT_BUILDERS = {
    "fact_post_vote": (fact_post_vote_rows, ("dim_user", "dim_post", "dim_sub", "dim_flair")),
    "fact_comment_vote": (fact_comment_vote_rows, ("dim_user", "dim_post", "dim_sub", "dim_flair", "dim_comment")),
    "fact_post_daily": (fact_post_daily_rows, ("dim_user", "dim_post", "dim_sub", "dim_flair", "dim_comment")),
}


def orphan_dates(facts: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """(fact_table, date_key, rows) for fact date keys missing from the calendar.

    Each fact is reduced to one row per date key before the anti join, so the
    check costs one small aggregate per fact.
    """
    parts = None
    for name, fact in facts.items():
        per_key = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("fact_table"), "date_key", "rows")
        parts = per_key if parts is None else parts.unionByName(per_key)
    return parts.join(dim_date.select("date_key"), "date_key", "left_anti").select("fact_table", "date_key", "rows")


# ---------------------------------------------------------------- jobs

def _forum(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, FORUM_TABLES)


def dim_date(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Calendar between ``start`` and ``end``; by default the whole years of forum activity."""
    if start is None or end is None:
        lo, hi = activity_bounds(_forum(spark, root))
        start, end = start or lo, end or hi
    return calendar(spark, start, end)


def _dimension_job(name: str):
    def job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        target = output_dir(spark, name, out)
        return build_dimension(name, _forum(spark, root), target)

    job.__name__ = name
    job.__doc__ = f"Build and write {name} with dense surrogate keys in natural-key order."
    return job


dim_user = _dimension_job("dim_user")
dim_sub = _dimension_job("dim_sub")
dim_flair = _dimension_job("dim_flair")
dim_post = _dimension_job("dim_post")
dim_comment = _dimension_job("dim_comment")


def build_fact(spark: SparkSession, root: str, name: str, out: str | None = None) -> DataFrame:
    """Fact rows of ``name`` over freshly written dimensions (the full load writes the facts themselves)."""
    target = output_dir(spark, name, out)
    t = _forum(spark, root)
    builder, needed = FACT_BUILDERS[name]
    dims = build_dimensions(spark, t, f"{target}/dims", names=needed)
    return builder(t, dims)


def fact_post_vote(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One fact row per current post vote, keyed to voter, post, community and flair."""
    return build_fact(spark, root, "fact_post_vote", out)


def fact_comment_vote(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One fact row per current comment vote, keyed to voter, post, community and comment."""
    return build_fact(spark, root, "fact_comment_vote", out)


def fact_post_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One fact row per post on its creation day with refreshed score and same-day counts."""
    return build_fact(spark, root, "fact_post_daily", out)


def load_star(spark: SparkSession, root: str, target: str, start: str | None = None,
              end: str | None = None) -> dict[str, DataFrame]:
    """Write all nine tables under ``target``: dimensions first, then facts read from them."""
    t = _forum(spark, root)
    dims = build_dimensions(spark, t, target, start, end)
    facts = run_concurrently(
        lambda name: write_table(FACT_BUILDERS[name][0](t, dims), f"{target}/{name}", partition_by=["date_key"]), FACTS)
    return {**dims, **facts}


def load_warehouse(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Fully reload the star schema into a new folder and report (table_name, row_count).

    Every run writes a complete new set of nine tables, so nothing is ever
    appended to an earlier load; fact rows whose date is missing from the
    calendar are kept and reported in ``orphan_dates``.
    """
    target = output_dir(spark, "load_warehouse", out)
    tables = load_star(spark, root, target, start, end)
    write_table(orphan_dates({n: tables[n] for n in FACTS}, tables["dim_date"]), f"{target}/orphan_dates")
    counts = None
    for name in DIMENSIONS + FACTS:
        one = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def fact_orphan_dates(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2025-12-31",
                      out: str | None = None) -> DataFrame:
    """Fact rows whose date key is not a day of the calendar ``start``..``end``, counted per fact and key."""
    target = output_dir(spark, "fact_orphan_dates", out)
    t = _forum(spark, root)
    dims = build_dimensions(spark, t, f"{target}/dims", names=("dim_user", "dim_post", "dim_sub", "dim_flair", "dim_comment"))
    facts = {name: FACT_BUILDERS[name][0](t, dims) for name in FACTS}
    return orphan_dates(facts, calendar(spark, start, end))
