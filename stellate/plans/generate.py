"""Synthetic forum tables of any size.

Every generator is a Spark job over ``spark.range``: rows are computed from
their row number, parents are found by an equi-join on a computed rank, and
random choices come from a seeded permutation of pair indexes, so no job
builds a cross product, loops in the driver or depends on unseeded
randomness.  The same sizes and seed give identical tables.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.columns import concat_text
from stellate.operators.identity import assign_dense_keys
from stellate.plans.common import DEFAULT_NOW, ts_lit
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import read_raw

DEFAULT_SEED = 42


def _ranked(df: DataFrame, id_col: str, rank_col: str) -> DataFrame:
    """(rank_col, id_col): 1-based rank of each id in ascending order."""
    return assign_dense_keys(df.select(id_col).distinct(), [id_col], rank_col)


def users_frame(spark: SparkSession, n: int = 30, now: str = DEFAULT_NOW) -> DataFrame:
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("user_id"), concat_text(F.lit("user"), i).alias("username"),
        concat_text(F.lit("user"), i, F.lit("@mail.com")).alias("email"),
        concat_text(F.lit("hash"), i).alias("password_hash"),
        F.when(i % 20 == 0, F.lit("suspended")).otherwise(F.lit("active")).alias("status"),
        F.lit(0).alias("karma"), ts_lit(now).alias("created_at"),
    )


def communities_frame(spark: SparkSession, n: int = 8, now: str = DEFAULT_NOW) -> DataFrame:
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("community_id"), concat_text(F.lit("sub"), i).alias("name"),
        concat_text(F.lit("Community number "), i).alias("description"), (i % 8 == 0).alias("is_private"),
        F.lit(0).alias("subscribers_count"), ts_lit(now).alias("created_at"),
    )


def flairs_frame(communities: DataFrame) -> DataFrame:
    """Two flairs per community: ids 2r-1 (Discussion, blue) and 2r (Question, green), r the community's rank."""
    ranked = _ranked(communities, "community_id", "r")
    kinds = F.array(
        F.struct(F.lit(1).alias("k"), F.lit("Discussion").alias("text"), F.lit("blue").alias("color")),
        F.struct(F.lit(0).alias("k"), F.lit("Question").alias("text"), F.lit("green").alias("color")),
    )
    return ranked.select("r", "community_id", F.inline(kinds)).select(
        (F.col("r") * 2 - F.col("k")).alias("flair_id"), "community_id", "text", "color"
    )


def posts_frame(spark: SparkSession, members: DataFrame, communities: DataFrame, flairs: DataFrame, n: int,
                now: str) -> DataFrame:
    """Posts 1..n, round-robin over members and communities by rank, each with its community's lowest flair."""
    users = _ranked(members, "member_id", "ur")
    subs = _ranked(communities, "community_id", "cr")
    u, m = users.count(), subs.count()
    if u == 0 or m == 0:
        n = 0
    lowest = flairs.groupBy("community_id").agg(F.min("flair_id").alias("flair_id"))
    i = F.col("id")
    rows = spark.range(1, n + 1).select(
        i.alias("post_id"), ((i - 1) % max(u, 1) + 1).alias("ur"), ((i - 1) % max(m, 1) + 1).alias("cr")
    )
    rows = rows.join(users, "ur", "inner").join(subs, "cr", "inner").join(lowest, "community_id", "left")
    p = F.col("post_id")
    kind = F.when((p % 10).isin(0, 1), F.lit("image")).when((p % 10).isin(2, 3), F.lit("link")).otherwise(F.lit("text"))
    return rows.select(
        "post_id", F.col("member_id").alias("user_id"), "community_id", "flair_id",
        concat_text(F.lit("Post "), p).alias("title"), concat_text(F.lit("Body of post "), p).alias("content"),
        kind.alias("type"), F.lit(0).alias("score"), ts_lit(now).alias("created_at"),
    )


def comments_frame(posts: DataFrame, members: DataFrame, now: str) -> DataFrame:
    """Comments 1 and 2 of every post, by the member of rank 1 + (post_id + seq) mod u."""
    users = _ranked(members, "member_id", "ur")
    u = users.count()
    rows = posts.select("post_id").distinct().select("post_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("seq"))
    rows = rows.withColumn("ur", F.lit(1) + (F.col("post_id") + F.col("seq")) % F.lit(max(u, 1)))
    rows = rows.join(users, "ur", "inner")
    return rows.select(
        "post_id", F.col("seq").cast("int"), F.col("member_id").alias("user_id"),
        concat_text(F.lit("Comment "), F.col("post_id"), F.lit("-"), F.col("seq")).alias("content"),
        F.lit(0).alias("score"), F.lit(0).alias("depth"), ts_lit(now).alias("created_at"),
    )


def subscriptions_frame(spark: SparkSession, members: DataFrame, communities: DataFrame, n: int, now: str) -> DataFrame:
    """The first n (user, community) pairs in user-then-community order, decoded from a row number."""
    users = _ranked(members, "member_id", "ur")
    subs = _ranked(communities, "community_id", "cr")
    u, m = users.count(), subs.count()
    k = min(n, u * m)
    i = F.col("id")
    rows = spark.range(0, k).select((F.floor(i / max(m, 1)) + 1).alias("ur"), (i % max(m, 1) + 1).alias("cr"))
    rows = rows.join(users, "ur", "inner").join(subs, "cr", "inner")
    return rows.select(F.col("member_id").alias("user_id"), "community_id", ts_lit(now).alias("since"))


def _permutation(n_items: int, seed: int) -> tuple[int, int]:
    """Multiplier a (coprime with n_items) and offset b of the bijection i -> (a*i + b) mod n_items."""
    rng = random.Random(seed)
    if n_items <= 1:
        return 1, 0
    while True:
        a = rng.randrange(1, n_items)
        if math.gcd(a, n_items) == 1:
            return a, rng.randrange(0, n_items)


def _permuted_index(k: int, n_items: int, seed: int, spark: SparkSession) -> DataFrame:
    """(rn, idx): rn = 1..k and distinct pseudo-random idx in [0, n_items), computed without overflow."""
    a, b = _permutation(n_items, seed)
    dec = "decimal(38,0)"
    idx = (F.col("id").cast(dec) * F.lit(str(a)).cast(dec) + F.lit(str(b)).cast(dec)) % F.lit(str(n_items)).cast(dec)
    return spark.range(0, k).select((F.col("id") + 1).alias("rn"), idx.alias("idx"))


def _split_index(width: int) -> list:
    """The 1-based row and column (ur, pr) of cell ``idx`` in a grid ``width`` wide, exact at any size."""
    return [F.expr(f"CAST(idx div {max(width, 1)} + 1 AS BIGINT)").alias("ur"), (F.col("idx") % max(width, 1) + 1).cast("long").alias("pr")]


def post_votes_frame(spark: SparkSession, members: DataFrame, posts: DataFrame, n: int, seed: int, now: str) -> DataFrame:
    """min(n, u*p) distinct (user, post) votes chosen by a seeded permutation; -1 when rn mod 3 = 0."""
    users = _ranked(members, "member_id", "ur")
    ps = _ranked(posts, "post_id", "pr")
    u, p = users.count(), ps.count()
    total = u * p
    rows = _permuted_index(min(n, total), total, seed, spark)
    rows = rows.select("rn", *_split_index(p))
    rows = rows.join(users, "ur", "inner").join(ps, "pr", "inner")
    return rows.select(
        F.col("member_id").alias("user_id"), "post_id", "rn",
        F.when(F.col("rn") % 3 == 0, F.lit(-1)).otherwise(F.lit(1)).cast("smallint").alias("value"),
        ts_lit(now).alias("voted_at"),
    )


def comment_votes_frame(spark: SparkSession, members: DataFrame, posts: DataFrame, n: int, seed: int, now: str) -> DataFrame:
    """min(n, u*p*2) distinct (user, post, seq) votes; +1 when rn mod 4 is 0 or 1, else -1."""
    users = _ranked(members, "member_id", "ur")
    ps = _ranked(posts, "post_id", "pr")
    u, p = users.count(), ps.count()
    total = u * p * 2
    rows = _permuted_index(min(n, total), total, seed, spark)
    rows = rows.select("rn", *_split_index(2 * p)).select(
        "rn", "ur", F.expr("(pr - 1) div 2 + 1").alias("pr"), ((F.col("pr") - 1) % 2 + 1).cast("int").alias("seq"))
    rows = rows.join(users, "ur", "inner").join(ps, "pr", "inner")
    return rows.select(
        F.col("member_id").alias("user_id"), "post_id", "seq", "rn",
        F.when((F.col("rn") % 4).isin(0, 1), F.lit(1)).otherwise(F.lit(-1)).cast("smallint").alias("value"),
        ts_lit(now).alias("voted_at"),
    )


# ---------------------------------------------------------------- jobs over the given tables

def gen_users(spark: SparkSession, root: str, n: int = 30, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Generate n users and write them as the new members table."""
    target = output_dir(spark, "gen_users", out)
    return write_table(users_frame(spark, n, now), f"{target}/members")


def gen_communities(spark: SparkSession, root: str, n: int = 8, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Generate n communities and write them as the new communities table."""
    target = output_dir(spark, "gen_communities", out)
    return write_table(communities_frame(spark, n, now), f"{target}/communities")


def gen_flairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two flairs for every community of the communities table."""
    target = output_dir(spark, "gen_flairs", out)
    return write_table(flairs_frame(read_raw(spark, root, "communities")), f"{target}/flairs")


def gen_posts(spark: SparkSession, root: str, n: int = 120, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """n posts over the members, communities and flairs tables."""
    target = output_dir(spark, "gen_posts", out)
    rows = posts_frame(spark, read_raw(spark, root, "members"), read_raw(spark, root, "communities"),
                       read_raw(spark, root, "flairs"), n, now)
    return write_table(rows, f"{target}/posts")


def gen_comments(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Two comments for every post of the posts table."""
    target = output_dir(spark, "gen_comments", out)
    rows = comments_frame(read_raw(spark, root, "posts"), read_raw(spark, root, "members"), now)
    return write_table(rows, f"{target}/comments")


def gen_subscriptions(spark: SparkSession, root: str, n: int = 100, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """The first n (member, community) pairs of the members and communities tables."""
    target = output_dir(spark, "gen_subscriptions", out)
    rows = subscriptions_frame(spark, read_raw(spark, root, "members"), read_raw(spark, root, "communities"), n, now)
    return write_table(rows, f"{target}/subscriptions")


def gen_post_votes(spark: SparkSession, root: str, n: int = 400, seed: int = DEFAULT_SEED, now: str = DEFAULT_NOW,
                   out: str | None = None) -> DataFrame:
    """n distinct seeded-random (member, post) votes over the members and posts tables."""
    target = output_dir(spark, "gen_post_votes", out)
    rows = post_votes_frame(spark, read_raw(spark, root, "members"), read_raw(spark, root, "posts"), n, seed, now)
    return write_table(rows, f"{target}/post_votes")


def gen_comment_votes(spark: SparkSession, root: str, n: int = 300, seed: int = DEFAULT_SEED, now: str = DEFAULT_NOW,
                      out: str | None = None) -> DataFrame:
    """n distinct seeded-random (member, post, seq) votes over the members and posts tables."""
    target = output_dir(spark, "gen_comment_votes", out)
    rows = comment_votes_frame(spark, read_raw(spark, root, "members"), read_raw(spark, root, "posts"), n, seed, now)
    return write_table(rows, f"{target}/comment_votes")


def generate_forum(spark: SparkSession, root: str, users: int = 30, communities: int = 8, posts: int = 120,
                   subscriptions: int = 100, post_votes: int = 400, comment_votes: int = 300,
                   seed: int = DEFAULT_SEED, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Write a whole synthetic forum, stage by stage, with scores maintained from the votes; report counts.

    Each stage reads the tables the earlier stages wrote.  Post and comment
    scores are the sums of their generated votes.
    """
    target = output_dir(spark, "generate_forum", out)
    m = write_table(users_frame(spark, users, now), f"{target}/members")
    mm = m.withColumnRenamed("user_id", "member_id")
    c = write_table(communities_frame(spark, communities, now), f"{target}/communities")
    fl = write_table(flairs_frame(c), f"{target}/flairs")
    p = write_table(posts_frame(spark, mm, c, fl, posts, now), f"{target}/_posts")
    cm = write_table(comments_frame(p, mm, now),
                     f"{target}/_comments")
    s = write_table(subscriptions_frame(spark, mm, c, subscriptions, now), f"{target}/subscriptions")
    pv = write_table(post_votes_frame(spark, mm, p, post_votes, seed, now), f"{target}/post_votes")
    cv = write_table(comment_votes_frame(spark, mm, p, comment_votes, seed, now), f"{target}/comment_votes")
    p_sum = pv.groupBy("post_id").agg(F.sum("value").cast("int").alias("_s"))
    c_sum = cv.groupBy("post_id", "seq").agg(F.sum("value").cast("int").alias("_s"))
    p2 = write_table(p.join(p_sum, "post_id", "left").withColumn("score", F.coalesce("_s", F.lit(0))).drop("_s")
                     .select(*p.columns), f"{target}/posts")
    cm2 = write_table(cm.join(c_sum, ["post_id", "seq"], "left").withColumn("score", F.coalesce("_s", F.lit(0)))
                      .drop("_s").select(*cm.columns), f"{target}/comments")
    parts = [("users", m), ("communities", c), ("flairs", fl), ("posts", p2), ("comments", cm2),
             ("subscriptions", s), ("post_votes", pv), ("comment_votes", cv)]
    counts = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.agg(*[F.sum(F.when(F.col("t") == name, F.col("n"))).cast("long").alias(name) for name, _ in parts])
