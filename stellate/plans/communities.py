"""Community jobs: removing and relating communities, counting subscribers, home feeds, samples and the history of post scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.changes import delete_keys, set_null_where, update_from
from stellate.operators.overlap import closest_groups
from stellate.operators.sampling import sample_per_group
from stellate.plans.votes import POST_KEY, post_requests, valid_value
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import read_raw, read_tables


def purge_communities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out the removal requests: flairs first, then the communities that have no flair left.

    A community goes with its subscriptions and posts, and the posts with their comments and votes; a refused one
    keeps everything but its requested flairs.  Returns one row per requested community with the rows it cost.
    """
    target = output_dir(spark, "purge_communities", out)
    t = read_tables(spark, root, ["removals", "communities", "flairs", "subscriptions", "posts", "comments", "votes"])
    flairs_gone = t["removals"].where(F.col("flair_id").isNotNull()).select("flair_id").distinct()
    flairs = write_table(delete_keys(t["flairs"], flairs_gone, ["flair_id"]), f"{target}/flairs")

    asked = t["removals"].where(F.col("flair_id").isNull()).select("community_id").distinct()
    asked = asked.join(t["communities"].select("community_id"), "community_id", "left_semi")
    blocking = flairs.groupBy("community_id").agg(F.count(F.lit(1)).alias("blocking_flairs"))
    report = write_table(asked.join(blocking, "community_id", "left").fillna(0, ["blocking_flairs"]).withColumn(
        "deleted", F.col("blocking_flairs") == 0), f"{target}/_requests")
    write_table(report.where(~F.col("deleted")), f"{target}/refused")
    doomed = report.where("deleted").select("community_id")
    doomed_posts = write_table(t["posts"].select("post_id", "community_id").join(doomed, "community_id", "left_semi"), f"{target}/_posts")

    write_table(delete_keys(t["communities"], doomed, ["community_id"]), f"{target}/communities")
    write_table(delete_keys(t["subscriptions"], doomed, ["community_id"]), f"{target}/subscriptions")
    left = delete_keys(t["posts"], doomed, ["community_id"])
    write_table(set_null_where(left, "flair_id", flairs_gone, "flair_id").select(*t["posts"].columns), f"{target}/posts")
    for name in ("comments", "votes"):
        write_table(delete_keys(t[name], doomed_posts, ["post_id"]).select(*t[name].columns), f"{target}/{name}")

    def cost(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("community_id").agg(F.sum("_n").alias(f"deleted_{name}"))

    one = F.lit(1).alias("_n")
    costs = [cost(t["subscriptions"].select("community_id", one), "subscriptions"), cost(doomed_posts.select("community_id", one), "posts")]
    for name in ("comments", "votes"):
        # Rows are counted per post before they meet the posts, so that a busy post is one row in the join.
        per_post = t[name].groupBy("post_id").agg(F.count(F.lit(1)).alias("_n"))
        costs.append(cost(per_post.join(doomed_posts.distinct(), "post_id"), name))
    for c in costs:
        report = report.join(c, "community_id", "left")
    return report.select("community_id", "blocking_flairs", "deleted", *[
        F.when(F.col("deleted"), F.coalesce(F.col(f"deleted_{n}"), F.lit(0))).otherwise(0).cast("long").alias(f"deleted_{n}")
        for n in ("subscriptions", "posts", "comments", "votes")])


def refresh_subscriber_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each community's subscriber count becomes the number of existing members who subscribe to it."""
    target = output_dir(spark, "refresh_subscriber_counts", out)
    t = read_tables(spark, root, ["communities", "subscriptions", "members"])
    pairs = t["subscriptions"].select("member_id", "community_id").distinct()
    counts = pairs.join(t["members"].select("member_id"), "member_id", "left_semi").groupBy("community_id").agg(F.count(F.lit(1)).alias("_n"))
    every = t["communities"].select("community_id").distinct().join(counts, "community_id", "left").fillna(0, ["_n"])
    every = write_table(every, f"{target}/_counts")
    write_table(update_from(t["communities"], every, ["community_id"], {"subscribers_count": "_n"}), f"{target}/communities")
    return t["communities"].select("community_id", F.col("subscribers_count").alias("_stored")).join(every, "community_id").select(
        "community_id", F.col("_n").cast("int").alias("subscribers_count"), (~F.col("_stored").eqNullSafe(F.col("_n"))).alias("changed"))


def member_feed(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` newest posts of the communities that each member subscribes to, newest first.

    A feed can only hold the ``k`` newest posts of any one community, so these are chosen first, and a busy community
    brings ``k`` rows to each of its subscribers, not all its posts.
    """
    target = output_dir(spark, "member_feed", out)
    t = read_tables(spark, root, ["members", "subscriptions", "posts"])
    newest = [F.col("created_at").desc(), F.col("post_id").desc()]
    posts = t["posts"].select("post_id", "community_id", "title", "created_at")
    top = posts.withColumn("_r", F.row_number().over(Window.partitionBy("community_id").orderBy(*newest))).where(F.col("_r") <= k).drop("_r")
    top = write_table(top, f"{target}/newest_posts")
    follows = t["subscriptions"].select("member_id", "community_id").distinct().join(t["members"].select("member_id"), "member_id", "left_semi")
    feed = follows.join(top.drop("title"), "community_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("member_id").orderBy(*newest))).where(F.col("rank") <= k)
    return feed.join(top.select("post_id", "title"), "post_id").select("member_id", "rank", "post_id", "community_id", "title", "created_at")


def post_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Every post's score at the end of each day on which it was voted on, and how far it moved since the last such day.

    A request moves the score by its value less the value it replaces.  The moves are summed per post and day before
    the running total, so a busy post is one row a day there; a repeated delivery replaces its equal and moves nothing.
    """
    t = read_tables(spark, root, ["votes", "members", "posts"])
    before = Window.partitionBy(*POST_KEY).orderBy("voted_at", "vote_id")
    moves = post_requests(t["votes"]).where(valid_value()).select(
        *POST_KEY, F.to_date("voted_at").alias("score_date"), (F.col("value") - F.coalesce(F.lag("value").over(before), F.lit(0))).alias("_move"))
    daily = moves.join(t["members"].select("member_id"), "member_id", "left_semi").groupBy("post_id", "score_date").agg(
        F.sum("_move").cast("long").alias("change"))
    days = Window.partitionBy("post_id").orderBy("score_date")
    return daily.join(t["posts"].select("post_id"), "post_id", "left_semi").select(
        "post_id", "score_date", F.sum("change").over(days).alias("score"), "change")


def related_communities(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """For every community the ``k`` others that share most of its subscribers, by the shared part of all their subscribers."""
    target = output_dir(spark, "related_communities", out)
    t = read_tables(spark, root, ["communities", "subscriptions", "members"])
    follows = t["subscriptions"].select("member_id", "community_id").distinct().join(t["members"].select("member_id"), "member_id", "left_semi").join(
        t["communities"].select("community_id"), "community_id", "left_semi")
    return closest_groups(write_table(follows, f"{target}/_follows"), "member_id", "community_id", k, target)


def sample_posts(spark: SparkSession, root: str, n: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable random sample of ``n`` posts of every community, with the number of its posts as the weight."""
    posts = read_raw(spark, root, "posts").select("community_id", "post_id")
    sizes = posts.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_posts"))
    return sample_per_group(posts, ["community_id"], ["post_id"], n, seed).join(sizes, "community_id").select("community_id", "draw", "post_id", "community_posts")
