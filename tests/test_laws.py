"""Laws the jobs must keep: splitting a batch changes nothing, a restarted stream equals the batch job,
cascades leave no orphans, generators hit their sizes, estimates stay within their error bound."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stellate.plans import bank, communities, forum, generate, reports, warehouse
from stellate.sources.tables import read_raw
from stellate.streaming import jobs as streams


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("cutoff", ["2024-06-01 00:00:00", "2025-07-01 00:00:00", "2030-01-01 00:00:00"])
def test_merge_equals_apply_all_for_any_cutoff(spark, small, tmp_path, cutoff):
    cols = ["member_id", "post_id", "value", "voted_at", "vote_id"]
    merged = forum.merge_vote_batch(spark, small, cutoff=cutoff, out=str(tmp_path / "m"))
    whole = forum.apply_post_votes(spark, small, out=str(tmp_path / "a"))
    assert _rows(merged, cols) == _rows(whole, cols)


def _split_votes(spark, root, folder, parts):
    """The vote log cut into ``parts`` files in arrival order, as a stream source folder."""
    votes = read_raw(spark, root, "votes").withColumn("_part", F.ntile(parts).over(
        Window.orderBy("received_at", "vote_id")))
    for i in range(1, parts + 1):
        votes.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _deliver(staged, source, i):
    """Move one staged part into the stream source folder as a single Parquet file."""
    os.makedirs(source, exist_ok=True)
    (data,) = glob.glob(f"{staged}/part{i:02d}/*.parquet")
    shutil.copy(data, f"{source}/part{i:02d}.parquet")


def test_stream_scores_survive_restart_and_equal_batch(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    _split_votes(spark, small, staged, 4)
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    for i in (1, 2):
        _deliver(staged, source, i)
    first = streams.stream_post_scores(spark, small, out=out, source=source, max_files_per_trigger=1)
    assert first.count() > 0
    for i in (3, 4):
        _deliver(staged, source, i)
    got = streams.stream_post_scores(spark, small, out=out, source=source, max_files_per_trigger=1)
    batch = forum.refresh_post_scores(spark, small, out=str(tmp_path / "b")).where("touched")
    assert _rows(got, ["post_id", "score"]) == _rows(batch, ["post_id", "score"])


def test_ingest_stream_restart_keeps_each_request_once(spark, small, tmp_path):
    staged = str(tmp_path / "staged")
    _split_votes(spark, small, staged, 3)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _deliver(staged, source, 1)
    streams.ingest_vote_stream(spark, small, out=out, source=source, max_files_per_trigger=1)
    for i in (2, 3):
        _deliver(staged, source, i)
    got = streams.ingest_vote_stream(spark, small, out=out, source=source, max_files_per_trigger=1)
    ids = [r.vote_id for r in got.select("vote_id").collect()]
    assert len(ids) == len(set(ids))
    batch = streams.stream_request_reasons(read_raw(spark, small, "votes"), read_raw(spark, small, "members"),
                                           read_raw(spark, small, "posts"), read_raw(spark, small, "comments"))
    assert sorted(ids) == sorted(r.vote_id for r in batch.where("reason IS NULL").select("vote_id").distinct().collect())


def test_purge_old_posts_leaves_no_orphans(spark, small, tmp_path):
    out = str(tmp_path)
    report = {r.table_name: r for r in forum.purge_old_posts(spark, small, out=out).collect()}
    posts = spark.read.parquet(f"{out}/posts")
    for name in ("comments", "votes"):
        kept = spark.read.parquet(f"{out}/{name}")
        doomed = spark.read.parquet(f"{out}/_doomed_posts")
        assert kept.join(doomed, "post_id", "left_semi").count() == 0
        assert report[name].deleted_rows + report[name].remaining_rows == read_raw(spark, small, name).count()
    assert posts.where(F.col("created_at") < F.lit("2024-04-01").cast("timestamp_ntz")).count() == 0


def test_generated_forum_has_reference_sizes(spark, small, tmp_path):
    out = str(tmp_path)
    counts = generate.generate_forum(spark, small, out=out).first().asDict()
    assert list(counts.values()) == [30, 8, 16, 120, 240, 100, 400, 300]
    posts = spark.read.parquet(f"{out}/posts")
    assert {r.type: r.n for r in posts.groupBy("type").agg(F.count("*").alias("n")).collect()} == {
        "image": 24, "link": 24, "text": 72}
    pv = spark.read.parquet(f"{out}/post_votes")
    assert pv.where("value = -1").count() == 133 and pv.select("user_id", "post_id").distinct().count() == 400
    assert posts.agg(F.sum("score")).first()[0] == 134
    cv = spark.read.parquet(f"{out}/comment_votes")
    assert cv.where("value = 1").count() == 150 and cv.select("user_id", "post_id", "seq").distinct().count() == 300
    subs = spark.read.parquet(f"{out}/subscriptions")
    assert subs.where("user_id = 13").count() == 4 and subs.where("user_id = 12").count() == 8


def test_generation_is_repeatable(spark, small, tmp_path):
    a = generate.gen_post_votes(spark, small, n=500, seed=7, out=str(tmp_path / "a"))
    b = generate.gen_post_votes(spark, small, n=500, seed=7, out=str(tmp_path / "b"))
    cols = ["user_id", "post_id", "rn", "value"]
    assert _rows(a, cols) == _rows(b, cols)
    assert a.where("value = -1").count() == 500 // 3


def test_approximate_distinct_counts_within_bound(spark, medium):
    est = {r.activity_date: r.active_members for r in forum.approx_daily_active_members(spark, medium).collect()}
    posts, comments, votes = (read_raw(spark, medium, n) for n in ("posts", "comments", "votes"))
    exact = (
        posts.select("member_id", F.to_date("created_at").alias("d"))
        .unionByName(comments.select("member_id", F.to_date("created_at").alias("d")))
        .unionByName(votes.where(F.col("value").isin(1, -1)).select("member_id", F.to_date("voted_at").alias("d")))
        .groupBy("d").agg(F.countDistinct("member_id").alias("n")).collect()
    )
    assert len(exact) == len(est)
    within = sum(abs(est[r.d] - r.n) <= 0.05 * r.n for r in exact)
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("stream,batch", [(streams.stream_fact_post_vote, warehouse.fact_post_vote), (streams.stream_comment_fact_vote, warehouse.fact_comment_vote)])
def test_stream_facts_restart_equals_batch(spark, small, tmp_path, stream, batch):
    staged = str(tmp_path / "staged")
    _split_votes(spark, small, staged, 3)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _deliver(staged, source, 1)
    assert stream(spark, small, out=out, source=source, max_files_per_trigger=1).count() > 0
    for i in (2, 3):
        _deliver(staged, source, i)
    got = stream(spark, small, out=out, source=source, max_files_per_trigger=1)
    want = batch(spark, small, out=str(tmp_path / "b"))
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_a_new_member_keeps_the_surrogate_keys_of_the_others(spark, small):
    t = {n: read_raw(spark, small, n) for n in ("members",)}
    known = warehouse.extended_dimension("dim_user", {"members": t["members"].where("member_id % 3 != 0")}, None)
    grown = warehouse.extended_dimension("dim_user", t, known)
    assert grown.join(known, ["user_key", "member_id"]).count() == known.count()
    keys = sorted(r.user_key for r in grown.collect())
    assert keys == list(range(1, t["members"].count() + 1))


def test_stream_welcome_restart_gives_one_welcome_per_account(spark, small, tmp_path):
    staged, source, out = str(tmp_path / "staged"), str(tmp_path / "source"), str(tmp_path / "out")
    accounts = read_raw(spark, small, "accounts").withColumn("_part", F.ntile(2).over(Window.orderBy("account_id")))
    for i in (1, 2):
        accounts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{staged}/part{i:02d}")
    _deliver(staged, source, 1)
    streams.stream_welcome_transactions(spark, small, out=out, source=source)
    _deliver(staged, source, 2)
    got = streams.stream_welcome_transactions(spark, small, out=out, source=source)
    batch = bank.welcome_transactions(spark, small, out=str(tmp_path / "b"))
    assert _rows(got, ["account_id", "currency_id", "amount"]) == _rows(batch, ["account_id", "currency_id", "amount"])
    ids = [r.transaction_id for r in got.collect()]
    existing = read_raw(spark, small, "transactions").agg(F.max("transaction_id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > existing


def test_purged_communities_leave_nothing_behind(spark, medium, tmp_path):
    report = communities.purge_communities(spark, medium, out=str(tmp_path))
    gone = report.where("deleted").select("community_id")
    assert gone.count() > 0 and report.where("not deleted").count() > 0
    kept = {n: spark.read.parquet(f"{tmp_path}/{n}") for n in ("communities", "flairs", "subscriptions", "posts", "comments", "votes")}
    for name in ("communities", "flairs", "subscriptions", "posts"):
        assert kept[name].join(gone, "community_id", "left_semi").count() == 0
    removed = read_raw(spark, medium, "posts").join(gone, "community_id", "left_semi").select("post_id")
    for name in ("comments", "votes"):
        assert kept[name].join(removed, "post_id", "left_semi").count() == 0
        assert kept[name].count() + report.agg(F.sum(f"deleted_{name}")).first()[0] == read_raw(spark, medium, name).count()
    cleared = read_raw(spark, medium, "removals").where("flair_id is not null").select("flair_id")
    assert kept["posts"].join(cleared, "flair_id", "left_semi").count() == 0


def test_reports_agree_over_a_loaded_star(spark, small, tmp_path):
    warehouse.load_warehouse(spark, small, out=str(tmp_path))
    for report in (reports.report_votes_by_day, reports.report_score_by_community, reports.report_top_posts):
        raw, star = report(spark, small), report(spark, small, star=str(tmp_path))
        assert raw.count() > 0
        assert raw.exceptAll(star).count() == star.exceptAll(raw).count() == 0, report.__name__


def test_new_posts_are_appended_once(spark, small, tmp_path):
    t = {n: read_raw(spark, small, n) for n in ("members", "communities", "posts")}
    requests = t["posts"].selectExpr("post_id AS request_id", "member_id", "community_id", "title", "content")
    add = lambda batch: forum.add_posts(spark, batch, t["members"], t["communities"], t["posts"], str(tmp_path)).count()
    half = requests.where("request_id % 2 = 0")
    first = add(half)
    assert add(half) == first
    assert add(requests) == spark.read.parquet(f"{tmp_path}/posts_appended").select("post_id").distinct().count() > first
