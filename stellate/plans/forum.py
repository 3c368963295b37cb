"""Forum jobs: vote upserts, score maintenance, counts, post inserts and deletes.

Each job reads the raw exports, computes the new state of the affected
tables with set-based operators, writes changed tables to a new folder under
the shared root and returns the rows its callers inspect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.changes import delete_keys, set_null_where, update_from, upsert
from stellate.operators.inserts import insert_rows
from stellate.operators.latest import latest_per_key
from stellate.plans.common import DEFAULT_NOW, ts_lit
from stellate.plans.votes import (
    COMMENT_KEY,
    ORDER,
    POST_KEY,
    comment_keys,
    comment_requests,
    current_comment_votes,
    current_post_votes,
    members_comment_votes,
    members_post_votes,
    post_requests,
    rejected_requests,
    score_sums,
    valid_requests,
)
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import DECLARED, FORUM_TABLES, read_raw, read_tables

# A post title holds at most this many characters (code points); longer titles are cut.
TITLE_LIMIT = 255


def _t(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)


def apply_post_votes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all post-vote requests as upserts; the current vote per (member, post).

    Requests are validated first and rejected ones are written with a reason;
    the current-vote table is written and returned.
    """
    target = output_dir(spark, "apply_post_votes", out)
    t = _t(spark, root, "votes", "members", "posts")
    write_table(rejected_requests(post_requests(t["votes"]), t["members"], t["posts"], ["post_id"]),
                f"{target}/rejected")
    return write_table(current_post_votes(t["votes"], t["members"], t["posts"]), f"{target}/post_votes")


def apply_comment_votes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all comment-vote requests as upserts; the current vote per (member, post, seq)."""
    target = output_dir(spark, "apply_comment_votes", out)
    t = _t(spark, root, "votes", "members", "comments")
    write_table(rejected_requests(comment_requests(t["votes"]), t["members"], comment_keys(t["comments"]),
                                  ["post_id", "seq"]), f"{target}/rejected")
    return write_table(current_comment_votes(t["votes"], t["members"], t["comments"]), f"{target}/comment_votes")


def refreshed_post_scores(posts: DataFrame, current: DataFrame) -> DataFrame:
    """Posts with ``score`` set to the sum of current votes where touched, and a ``touched`` flag."""
    return update_from(posts, score_sums(current, ["post_id"]), ["post_id"], {"score": "_sum"}, flag="touched")


def refresh_post_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each touched post's score becomes the sum of its current votes; others keep the stored score.

    The posts are written once, with the new scores and a column ``touched``.
    """
    target = output_dir(spark, "refresh_post_scores", out)
    t = _t(spark, root, "votes", "members", "posts")
    scored = refreshed_post_scores(t["posts"], members_post_votes(t["votes"], t["members"]))
    return write_table(scored, f"{target}/posts").select("post_id", "score", "touched")


def refreshed_comment_scores(comments: DataFrame, current: DataFrame) -> DataFrame:
    """One row per comment key: the vote sum where touched, else the greatest stored score."""
    stored = comments.groupBy("post_id", "seq").agg(F.max("score").alias("score"))
    return update_from(stored, score_sums(current, ["post_id", "seq"]), ["post_id", "seq"], {"score": "_sum"},
                       flag="touched")


def refresh_comment_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each touched comment's score becomes the sum of its current votes; others keep their stored score.

    The comments table is written with the new scores on every row of a key.
    """
    target = output_dir(spark, "refresh_comment_scores", out)
    t = _t(spark, root, "votes", "members", "comments")
    current = members_comment_votes(t["votes"], t["members"])
    scores = write_table(refreshed_comment_scores(t["comments"], current), f"{target}/_scores")
    changed = scores.where("touched").select("post_id", "seq", "score")
    write_table(update_from(t["comments"], changed, ["post_id", "seq"], {"score": "score"}), f"{target}/comments")
    return scores.select("post_id", "seq", "score", "touched")


def post_count(spark: SparkSession, root: str) -> DataFrame:
    """Posts written by each member; 0 for members without posts."""
    t = _t(spark, root, "members", "posts")
    counts = t["posts"].groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    return t["members"].select("member_id").join(counts, "member_id", "left").select(
        "member_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("post_count")
    )


def avg_post_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored post score per community; NULL for a community without scored posts."""
    t = _t(spark, root, "communities", "posts")
    avgs = t["posts"].groupBy("community_id").agg(F.avg(F.col("score").cast("double")).alias("avg_score"))
    return t["communities"].select("community_id").join(avgs, "community_id", "left").select(
        "community_id", "avg_score"
    )


def add_posts(spark: SparkSession, requests: DataFrame, members: DataFrame, communities: DataFrame,
              posts: DataFrame, target: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Insert text posts from ``requests`` (request_id, member_id, community_id, title, content).

    A request whose member or community is unknown is rejected on its own and
    reported.  Accepted requests get new post ids after the greatest existing
    one, in request order, the title cut to 255 characters, type 'text', no
    flair, score 0 and ``now`` as creation time; they are appended to the posts
    table folder, once however often the job runs.
    """
    wanted = requests.select("request_id", "member_id", "community_id", F.substring("title", 1, TITLE_LIMIT).alias("title"), "content", F.lit("text").alias("type"))
    rows = insert_rows(wanted, "request_id", DECLARED["posts"], {"members": members, "communities": communities, "posts": posts}, target, ts_lit(now))
    return rows.where("violation IS NULL").select("request_id", *posts.columns)


def purge_old_posts(spark: SparkSession, root: str, cutoff: str = "2024-04-01 00:00:00", out: str | None = None) -> DataFrame:
    """Delete posts created before ``cutoff`` and cascade to their comments and all vote requests on them."""
    target = output_dir(spark, "purge_old_posts", out)
    t = _t(spark, root, "posts", "comments", "votes")
    doomed = t["posts"].where(F.col("created_at") < ts_lit(cutoff)).select("post_id")
    doomed = write_table(doomed, f"{target}/_doomed_posts")
    survivors = {
        "posts": t["posts"].join(doomed, "post_id", "left_anti"),
        "comments": delete_keys(t["comments"], doomed, ["post_id"]),
        "votes": delete_keys(t["votes"], doomed, ["post_id"]),
    }
    rows = []
    for name in ("posts", "comments", "votes"):
        kept = write_table(survivors[name], f"{target}/{name}").count()
        rows.append(t[name].agg(F.count(F.lit(1)).alias("_all")).select(
            F.lit(name).alias("table_name"),
            (F.col("_all") - F.lit(kept)).cast("long").alias("deleted_rows"),
            F.lit(kept).cast("long").alias("remaining_rows"),
        ))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def _deleted_status(members: DataFrame) -> DataFrame:
    return members.where(F.lower(F.trim(F.col("status"))) == "deleted").select("member_id").distinct()


def restrict_report(members: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Requested (deleted-status) members with the post and comment rows that block their deletion."""
    requested = _deleted_status(members)
    authored = posts.select("member_id", F.lit(1).alias("_p"), F.lit(0).alias("_c")).unionByName(
        comments.select("member_id", F.lit(0).alias("_p"), F.lit(1).alias("_c"))
    ).join(requested, "member_id", "left_semi")
    counts = authored.groupBy("member_id").agg(F.sum("_p").alias("bp"), F.sum("_c").alias("bc"))
    rep = requested.join(counts, "member_id", "left").select(
        "member_id",
        F.coalesce(F.col("bp"), F.lit(0)).cast("long").alias("blocking_posts"),
        F.coalesce(F.col("bc"), F.lit(0)).cast("long").alias("blocking_comments"),
    )
    return rep.withColumn("blocked", (F.col("blocking_posts") > 0) | (F.col("blocking_comments") > 0))


def delete_members_restrict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Request deletion of deleted-status members; members still authoring posts or comments are blocked."""
    target = output_dir(spark, "delete_members_restrict", out)
    t = _t(spark, root, "members", "posts", "comments")
    report = write_table(restrict_report(t["members"], t["posts"], t["comments"]), f"{target}/report")
    write_table(report.where("blocked"), f"{target}/blocked")
    return report


def scores_without_members(current: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, score): sums over the votes of other members, for the targets on which a member of ``gone`` had a vote.

    A member's delete removes only the member's own votes and leaves every other current vote current.
    """
    marked = current.join(gone.select("member_id").distinct().withColumn("_gone", F.lit(True)), "member_id", "left")
    return marked.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("_gone").isNull(), F.col("value"))), F.lit(0)).cast("int").alias("score"),
        F.count("_gone").alias("_n")).where("_n > 0").drop("_n")


def purge_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete unblocked deleted-status members, cascade to their vote requests, refresh affected scores.

    Returns one row per post that held a current vote of a purged member, with
    its score recomputed over the remaining requests.  Members, votes, posts
    and comments are written with the changes.
    """
    target = output_dir(spark, "purge_members", out)
    t = _t(spark, root, "members", "posts", "comments", "votes")
    report = restrict_report(t["members"], t["posts"], t["comments"])
    doomed = write_table(report.where(~F.col("blocked")).select("member_id"), f"{target}/_doomed")
    write_table(delete_keys(t["members"], doomed, ["member_id"]), f"{target}/members")
    write_table(delete_keys(t["votes"], doomed, ["member_id"]), f"{target}/votes")
    scores = scores_without_members(members_post_votes(t["votes"], t["members"]), doomed, ["post_id"])
    scores = write_table(scores.join(t["posts"].select("post_id"), "post_id", "left_semi"), f"{target}/_post_scores")
    write_table(update_from(t["posts"], scores, ["post_id"], {"score": "score"}), f"{target}/posts")
    cscores = scores_without_members(members_comment_votes(t["votes"], t["members"]), doomed, ["post_id", "seq"])
    write_table(update_from(t["comments"], cscores, ["post_id", "seq"], {"score": "score"}), f"{target}/comments")
    return scores


def delete_orphan_flairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete flairs of missing communities and clear them from every post (ON DELETE SET NULL)."""
    target = output_dir(spark, "delete_orphan_flairs", out)
    t = _t(spark, root, "flairs", "communities", "posts")
    doomed = write_table(t["flairs"].join(t["communities"].select("community_id"), "community_id", "left_anti")
                         .select("flair_id"), f"{target}/_doomed")
    write_table(delete_keys(t["flairs"], doomed, ["flair_id"]), f"{target}/flairs")
    posts = write_table(set_null_where(t["posts"], "flair_id", doomed, "flair_id", flag="cleared"), f"{target}/_posts")
    write_table(posts.drop("cleared"), f"{target}/posts")
    return posts.select("post_id", "flair_id", "cleared")


def deduplicated_comments(comments: DataFrame) -> DataFrame:
    """One row per (post_id, seq): the latest created_at, then the greatest content (NULL lowest), kept whole."""
    return latest_per_key(comments, ["post_id", "seq"], ["created_at", "content"]).select(*comments.columns)


def dedupe_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collapse the comment export to one row per key and write the deduplicated table."""
    target = output_dir(spark, "dedupe_comments", out)
    return write_table(deduplicated_comments(read_raw(spark, root, "comments")), f"{target}/comments")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row with the raw row count of every forum table (repeated rows included)."""
    t = read_tables(spark, root, FORUM_TABLES)
    per_table = None
    for name in FORUM_TABLES:
        one = t[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        per_table = one if per_table is None else per_table.unionByName(one)
    return per_table.agg(*[F.sum(F.when(F.col("t") == n, F.col("n"))).cast("long").alias(n) for n in FORUM_TABLES])


def merge_vote_batch(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Merge the requests received at or after ``cutoff`` into the stored current-vote table.

    The stored table is built from requests received before ``cutoff`` and
    written first; the merge keeps the greater (voted_at, vote_id) per key, so
    the result equals applying every request at once.  The merged table is
    written to a new folder, never over the stored one.
    """
    target = output_dir(spark, "merge_vote_batch", out)
    t = _t(spark, root, "votes", "members", "posts")
    early = t["votes"].where(F.col("received_at") < ts_lit(cutoff))
    late = t["votes"].where(F.col("received_at") >= ts_lit(cutoff))
    stored = write_table(current_post_votes(early, t["members"], t["posts"]), f"{target}/stored_post_votes")
    batch = current_post_votes(late, t["members"], t["posts"])
    return write_table(upsert(stored, batch, POST_KEY, ORDER), f"{target}/post_votes")


def refresh_scores_incremental(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00",
                               out: str | None = None) -> DataFrame:
    """Recompute scores only for posts touched by the batch received at or after ``cutoff``.

    The current votes before the batch are stored first; the batch is merged
    into them, and only touched posts change in the written posts table.
    """
    target = output_dir(spark, "refresh_scores_incremental", out)
    t = _t(spark, root, "votes", "members", "posts")
    early = t["votes"].where(F.col("received_at") < ts_lit(cutoff))
    late = post_requests(t["votes"].where(F.col("received_at") >= ts_lit(cutoff)))
    stored = write_table(current_post_votes(early, t["members"], t["posts"]), f"{target}/stored_post_votes")
    batch_valid = valid_requests(late, t["members"], t["posts"], ["post_id"])
    touched = write_table(batch_valid.select("post_id").distinct(), f"{target}/_touched")
    batch_current = current_post_votes(late, t["members"], t["posts"])
    # All posts are summed before the touched ones are picked: the other way round, one task would get all votes of a post.
    sums = score_sums(upsert(stored, batch_current, POST_KEY, ORDER), ["post_id"]).withColumnRenamed("_sum", "score")
    scores = write_table(sums.join(touched, "post_id", "left_semi"), f"{target}/scores")
    write_table(update_from(t["posts"], scores, ["post_id"], {"score": "score"}), f"{target}/posts")
    return scores


def post_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """One row per post and day with counted comments and current votes cast that day.

    Comment and vote events are unioned and aggregated once by (post, day),
    instead of a full outer join of two aggregates.
    """
    t = _t(spark, root, "votes", "members", "posts", "comments")
    comments = t["comments"].groupBy("post_id", "seq").agg(F.max("created_at").alias("created_at")).select(
        "post_id", F.to_date("created_at").alias("activity_date"), F.lit(1).alias("_c"), F.lit(0).alias("_v"),
        F.lit(0).alias("_val"),
    )
    votes = members_post_votes(t["votes"], t["members"]).select(
        "post_id", F.to_date("voted_at").alias("activity_date"), F.lit(0).alias("_c"), F.lit(1).alias("_v"),
        F.col("value").cast("int").alias("_val"),
    )
    per_day = comments.unionByName(votes).groupBy("post_id", "activity_date").agg(
        F.sum("_c").cast("long").alias("comments"), F.sum("_v").cast("long").alias("votes"),
        F.sum("_val").cast("long").alias("net_votes"),
    )
    return per_day.join(t["posts"].select("post_id"), "post_id", "left_semi")


def approx_daily_active_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members active per day (posting, commenting or a valid vote request).

    HyperLogLog++ sketches are built per task and merged, so a busy day never
    gathers its members in one place.
    """
    t = _t(spark, root, "posts", "comments", "votes")
    acts = (
        t["posts"].select("member_id", F.to_date("created_at").alias("activity_date"))
        .unionByName(t["comments"].select("member_id", F.to_date("created_at").alias("activity_date")))
        .unionByName(t["votes"].where(F.col("value").isin(1, -1))
                     .select("member_id", F.to_date("voted_at").alias("activity_date")))
    )
    return acts.groupBy("activity_date").agg(
        F.approx_count_distinct("member_id", rsd).cast("double").alias("active_members")
    )


def approx_distinct_voters_by_community(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members holding a current vote on each community's posts."""
    t = _t(spark, root, "votes", "members", "posts")
    current = current_post_votes(t["votes"], t["members"], t["posts"])
    with_comm = current.join(t["posts"].select("post_id", "community_id"), "post_id", "inner")
    return with_comm.groupBy("community_id").agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("voters"))


def refresh_karma(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each member's karma becomes the sum of the current votes on the member's posts and comments.

    Votes are summed per post and comment before they meet the authors, so a busy post is one row there.
    """
    target = output_dir(spark, "refresh_karma", out)
    t = _t(spark, root, "members", "posts", "comments", "votes")
    authors = latest_per_key(t["comments"], ["post_id", "seq"], ["created_at", "content", "member_id"], payload=[])
    on_posts = score_sums(members_post_votes(t["votes"], t["members"]), ["post_id"]).join(t["posts"].select("post_id", "member_id"), "post_id")
    on_comments = score_sums(members_comment_votes(t["votes"], t["members"]), ["post_id", "seq"]).join(authors, ["post_id", "seq"])
    earned = on_posts.select("member_id", "_sum").unionByName(on_comments.select("member_id", "_sum")).groupBy("member_id").agg(F.sum("_sum").alias("_sum"))
    every = t["members"].select("member_id", F.col("karma").alias("_stored")).join(earned, "member_id", "left").select(
        "member_id", F.coalesce("_sum", F.lit(0)).cast("int").alias("karma"), "_stored")
    every = write_table(every.select("member_id", "karma", (~F.col("karma").eqNullSafe(F.col("_stored"))).alias("changed")), f"{target}/_karma")
    write_table(update_from(t["members"], every.select("member_id", "karma").distinct(), ["member_id"], {"karma": "karma"}).select(*t["members"].columns), f"{target}/members")
    return every
