"""Vote requests: validation and the current vote per key.

A request is valid when its value is 1 or -1 and its member and target exist.
Value validity is a property of the request; existence is a property of the
key, so the value filter runs first, the latest request per key is chosen with
a map-side-combined aggregate, and existence is tested afterwards on the
(smaller) per-key result with semi joins.  Invalid requests therefore change
nothing, and a later invalid request never hides an earlier valid one.
Repeated deliveries of a vote_id are identical rows and pick the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.latest import latest_per_key

POST_KEY = ["member_id", "post_id"]
COMMENT_KEY = ["member_id", "post_id", "seq"]
ORDER = ["voted_at", "vote_id"]


def valid_value():
    """A vote value is valid when it is 1 or -1."""
    return F.col("value").isin(1, -1)


def post_requests(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("seq").isNull())


def comment_requests(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("seq").isNotNull())


def comment_keys(comments: DataFrame) -> DataFrame:
    return comments.select("post_id", "seq").distinct()


def members_post_votes(votes: DataFrame, members: DataFrame) -> DataFrame:
    """The winning valid request per member and post, whether or not the post exists.

    Sums over posts start from here and meet the posts afterwards: a join on the post before the sum would gather all
    votes of a hot post in one task.
    """
    latest = latest_per_key(post_requests(votes).where(valid_value()), POST_KEY, ORDER, ["value"])
    return latest.join(members.select("member_id"), "member_id", "left_semi").select(
        "member_id", "post_id", "value", "voted_at", "vote_id")


def current_post_votes(votes: DataFrame, members: DataFrame, posts: DataFrame) -> DataFrame:
    """(member_id, post_id, value, voted_at, vote_id): the winning valid request per member and existing post."""
    return members_post_votes(votes, members).join(posts.select("post_id"), "post_id", "left_semi").select(
        "member_id", "post_id", "value", "voted_at", "vote_id")


def members_comment_votes(votes: DataFrame, members: DataFrame) -> DataFrame:
    """The winning valid request per member and comment, whether or not the comment exists; see above."""
    latest = latest_per_key(comment_requests(votes).where(valid_value()), COMMENT_KEY, ORDER, ["value"])
    return latest.join(members.select("member_id"), "member_id", "left_semi").select(
        "member_id", "post_id", "seq", "value", "voted_at", "vote_id")


def current_comment_votes(votes: DataFrame, members: DataFrame, comments: DataFrame) -> DataFrame:
    """(member_id, post_id, seq, value, voted_at, vote_id): the winning valid request per member and existing comment."""
    return members_comment_votes(votes, members).join(comment_keys(comments), ["post_id", "seq"], "left_semi").select(
        "member_id", "post_id", "seq", "value", "voted_at", "vote_id")


def rejected_requests(requests: DataFrame, members: DataFrame, targets: DataFrame, target_cols: list[str]) -> DataFrame:
    """Each invalid request once, with the first failing reason."""
    once = requests.dropDuplicates(["vote_id"])
    known_member = members.select("member_id").distinct().withColumn("_m", F.lit(True))
    known_target = targets.select(*target_cols).distinct().withColumn("_t", F.lit(True))
    tagged = once.join(known_member, "member_id", "left").join(known_target, target_cols, "left")
    reason = (
        F.when(~F.coalesce(valid_value(), F.lit(False)), F.lit("invalid_value"))
        .when(F.col("_m").isNull(), F.lit("unknown_member"))
        .when(F.col("_t").isNull(), F.lit("unknown_target"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_m", "_t")


def valid_requests(requests: DataFrame, members: DataFrame, targets: DataFrame, target_cols: list[str]) -> DataFrame:
    """Valid requests, each vote_id once."""
    return (
        requests.where(valid_value())
        .join(members.select("member_id"), "member_id", "left_semi")
        .join(targets.select(*target_cols).distinct(), target_cols, "left_semi")
        .dropDuplicates(["vote_id"])
    )


def score_sums(current: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of current vote values per target, as int."""
    return current.groupBy(*keys).agg(F.sum("value").cast("int").alias("_sum"))
