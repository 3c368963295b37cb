"""Report tables over the star schema: votes by day, score by community, top posts, activity by member.

Each report reads a loaded star if given its folder (``star``).  Otherwise it takes its facts from the raw tables with
the natural ids as keys, since a sum needs no surrogate keys and so no dimension has to be written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.columns import date_key
from stellate.plans.forum import deduplicated_comments
from stellate.plans.votes import current_comment_votes, current_post_votes
from stellate.plans.warehouse import FACT_BUILDERS
from stellate.sources.storage import output_dir, replace_table
from stellate.sources.tables import FORUM_TABLES, read_tables


def natural_dimensions(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with the natural ids as their keys."""
    comments = t["comments"].groupBy("post_id", "seq").agg(F.max("created_at").alias("created_at"))
    return {
        "dim_user": t["members"].select("member_id", F.col("member_id").alias("user_key")),
        "dim_sub": t["communities"].select("community_id", F.col("community_id").alias("sub_key")),
        "dim_flair": t["flairs"].select("flair_id", F.col("flair_id").alias("flair_key")),
        "dim_post": t["posts"].select("post_id", F.col("post_id").alias("post_key"), "title", "member_id", "community_id", "flair_id",
                                      date_key("created_at").alias("created_date_key")),
        "dim_comment": comments.select("post_id", "seq", date_key("created_at").alias("created_date_key")),
    }


def _facts(spark: SparkSession, root: str, name: str, star: str | None) -> tuple[dict[str, DataFrame], DataFrame]:
    if star:
        dims = {d: spark.read.parquet(f"{star}/{d}") for d in FACT_BUILDERS[name][1]}
        return dims, spark.read.parquet(f"{star}/{name}")
    t = read_tables(spark, root, FORUM_TABLES)
    dims = natural_dimensions(t)
    return dims, FACT_BUILDERS[name][0](t, dims)


def report_votes_by_day(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    """Post votes per date key: count, up, down and net."""
    _, fact = _facts(spark, root, "fact_post_vote", star)
    return fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(F.col("vote_value") == 1, 1)).alias("upvotes"),
        F.count(F.when(F.col("vote_value") == -1, 1)).alias("downvotes"),
        F.sum("vote_value").cast("long").alias("net_score"),
    )


def report_score_by_community(spark: SparkSession, root: str, star: str | None = None) -> DataFrame:
    """Post count, total and mean refreshed score per community, with a grand-total row (NULL community), also over no posts."""
    dims, fact = _facts(spark, root, "fact_post_daily", star)
    scored = F.count("post_score").alias("_scored")
    per_key = fact.groupBy("sub_key").agg(F.count(F.lit(1)).alias("posts"), F.sum("post_score").cast("long").alias("total_score"), scored)
    rows = per_key.join(dims["dim_sub"].select("sub_key", "community_id"), "sub_key")
    total = rows.agg(F.lit(None).cast("long").alias("community_id"), F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
                     F.sum("total_score").alias("total_score"), F.sum("_scored").alias("_scored"))
    mean = F.when(F.col("_scored") > 0, F.col("total_score") / F.col("_scored")).alias("avg_score")
    return rows.select(*total.columns).unionByName(total).select("community_id", "posts", "total_score", mean)


def report_top_posts(spark: SparkSession, root: str, k: int = 10, star: str | None = None) -> DataFrame:
    """The ``k`` highest refreshed scores (ties by post id), ranked 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k merged once, and only these k rows meet the titles.  Post
    keys have the order of the post ids.
    """
    dims, fact = _facts(spark, root, "fact_post_daily", star)
    best = [F.col("post_score").desc(), F.col("post_key").asc()]
    top = fact.where(F.col("post_score").isNotNull()).select("post_key", "post_score").orderBy(*best).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*best)).cast("int"))
    return ranked.join(dims["dim_post"], "post_key").select("rank", "post_id", "community_id", "title", "post_score")


def report_activity_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Per member: posts in known communities, counted comments, current post and comment votes.

    The four activities are unioned as tagged events and counted in one
    aggregation before the single join to the members.
    """
    t = read_tables(spark, root, FORUM_TABLES)
    authors = t["posts"].join(t["communities"].select("community_id"), "community_id", "left_semi").select("member_id")
    comments = deduplicated_comments(t["comments"]).select("member_id")
    pv = current_post_votes(t["votes"], t["members"], t["posts"]).select("member_id")
    cv = current_comment_votes(t["votes"], t["members"], t["comments"]).select("member_id")
    events = (
        authors.withColumn("_k", F.lit(0)).unionByName(comments.withColumn("_k", F.lit(1)))
        .unionByName(pv.withColumn("_k", F.lit(2))).unionByName(cv.withColumn("_k", F.lit(3)))
    )
    counts = events.groupBy("member_id").agg(*[F.count(F.when(F.col("_k") == i, 1)).alias(f"_n{i}") for i in range(4)])
    names = ["posts", "comments", "post_votes", "comment_votes"]
    return t["members"].select("member_id").join(counts, "member_id", "left").select(
        "member_id", *[F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias(n) for i, n in enumerate(names)]
    )


def report_votes_subtotals(spark: SparkSession, root: str, table: str = "report_votes_subtotals", star: str | None = None, out: str | None = None) -> DataFrame:
    """Post votes by year, month and community with all subtotals, kept as the catalog table ``table``.

    A NULL month stands for the whole year, a NULL year for all time and a NULL community for all of them.  Votes are
    summed per member first, so that the subtotals are made of few rows.  Each load replaces the table as a whole.
    """
    dims, fact = _facts(spark, root, "fact_post_vote", star)
    year, month = F.floor(F.col("date_key") / 10000).cast("int"), F.floor(F.col("date_key") / 100 % 100).cast("int")
    each = fact.groupBy(year.alias("year"), month.alias("month"), "sub_key", "user_key").agg(F.count(F.lit(1)).alias("n"), F.sum("vote_value").alias("net"))
    named = each.join(dims["dim_sub"].select("sub_key", "community_id"), "sub_key")
    times = (["year", "month"], ["year"], [])
    levels = [[F.col(c) for c in (*time, *place)] for time in times for place in (["community_id"], [])]
    totals = named.groupingSets(levels, "year", "month", "community_id").agg(
        F.sum("n").alias("votes"), F.sum("net").alias("net_score"), F.countDistinct("user_key").alias("voters"))
    return replace_table(totals, table, output_dir(spark, "report_votes_subtotals", out))
