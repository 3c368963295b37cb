"""Deletes by declared references: hand-worked chains, and agreement with the jobs that delete one kind of row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stellate.operators.declared import CASCADE, CLEAR, RESTRICT, Field, Reference, Table
from stellate.operators.references import delete_rows
from stellate.plans import communities, deletions, forum
from stellate.sources.tables import DECLARED, I, L, read_tables
from tests.helpers import write_export

T = dt.datetime


def test_batch_follows_cascade_restrict_and_clear(spark, tmp_path):
    early, late = T(2024, 1, 1), T(2025, 1, 1)
    root = write_export(spark, str(tmp_path / "in"), {
        "members": [(m, f"m{m}", None, None, early, " Deleted" if m in (2, 3, 4) else "active", 0) for m in (1, 2, 3, 4)],
        "communities": [(c, f"c{c}", None, early, False, 0) for c in (10, 11, 12)],
        "flairs": [(20, 10, "a", None), (21, 11, "b", None), (22, 11, "c", None), (23, 12, "d", None)],
        # 2 wrote only a post that goes with community 10, 3 also a comment that stays, 4 nothing.
        "posts": [(100, 2, 10, 20, "t", None, "text", late, 7), (101, 1, 11, 21, "t", None, "text", late, 9), (102, 1, 12, 23, "t", None, "text", early, 9)],
        "comments": [(100, 1, 3, None, late, 0, 0), (101, 1, 3, None, late, 5, 0), (101, 1, 3, None, late, 5, 0), (102, 1, 1, None, late, 0, 0)],
        "votes": [(1, 4, 101, None, 1, late, late), (2, 1, 101, None, -1, late, late), (3, 1, 100, 1, 1, late, late), (4, 4, 101, 1, 1, late, late)],
        "subscriptions": [(4, 11, early), (1, 10, early), (1, 10, late), (1, 11, late)],
        # Community 11 keeps flair 22 and so is refused; 99 is unknown.
        "removals": [(1, 10, None, late), (2, 10, 20, late), (3, 11, None, late), (4, 11, 21, late), (5, 99, None, late), (6, 10, None, late)],
    })
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in deletions.carry_out_deletions(spark, root, out=out).collect())
    assert got == sorted([
        ("communities", "10", "deleted"), ("communities", "11", "refused"), ("flairs", "20", "deleted"), ("flairs", "21", "deleted"),
        ("members", "2", "deleted"), ("members", "3", "refused"), ("members", "4", "deleted"), ("posts", "100", "deleted"), ("posts", "102", "deleted"),
        ("posts", "101", "cleared"), ("comments", "100|1", "deleted"), ("comments", "102|1", "deleted"), ("subscriptions", "4|11", "deleted"),
        ("subscriptions", "1|10", "deleted"), ("votes", "1", "deleted"), ("votes", "3", "deleted"), ("votes", "4", "deleted")])
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    assert [(r.post_id, r.flair_id, r.score) for r in read("posts").collect()] == [(101, None, -1)]
    assert [(r.post_id, r.seq, r.score) for r in read("comments").collect()] == [(101, 1, 0)] * 2
    assert [r.vote_id for r in read("votes").collect()] == [2]


def test_a_refusal_travels_up_a_chain_of_tables(spark, tmp_path):
    """a <- b <- c cascade, d forbids deletes of c, and e only loses its reference to b."""
    ref = lambda parent, rule: (Reference(("up",), parent, ("id",), rule),)
    table = lambda name, *refs: Table(name, "", ("id",), (Field("id", L), Field("up", I)), *refs)
    declared = {t.name: t for t in (table("e", ref("b", CLEAR)), table("d", ref("c", RESTRICT)), table("c", ref("b", CASCADE)), table("b", ref("a", CASCADE)), table("a"))}
    rows = {"a": [(1, None), (2, None)], "b": [(1, 1), (2, 2), (3, None)], "c": [(1, 1), (2, 2)], "d": [(1, 1), (5, None)], "e": [(1, 1), (2, 2), (3, 3)]}
    tables = {n: spark.createDataFrame(r, "id long, up int") for n, r in rows.items()}
    ask = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    ids = lambda found: {n: sorted(r.id for r in df.collect()) for n, df in found.items() if df.count()}
    done = delete_rows(tables, declared, {"a": ask(1, 2, 7)}, str(tmp_path / "x"))
    assert ids(done.deleted) == {"a": [2], "b": [2], "c": [2]} and ids(done.refused) == {"a": [1]} and ids(done.cleared) == {"e": [2]}
    both = delete_rows(tables, declared, {"a": ask(1), "d": ask(1)}, str(tmp_path / "y"))
    assert ids(both.deleted) == {"a": [1], "b": [1], "c": [1], "d": [1]} and ids(both.refused) == {} and ids(both.cleared) == {"e": [1]}


def test_one_kind_of_delete_equals_its_own_job(spark, small, tmp_path):
    t = read_tables(spark, small, deletions.TABLES)
    removals = read_tables(spark, small, ["removals"])["removals"]

    def same(name: str, job: str) -> None:
        a, b = (spark.read.parquet(f"{tmp_path}/{x}/{name}").select(*t[name].columns) for x in (job, f"{job}_by_references"))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, (job, name)

    communities.purge_communities(spark, small, out=f"{tmp_path}/communities")
    delete_rows(t, DECLARED, {"flairs": removals.where("flair_id IS NOT NULL"), "communities": removals.where("flair_id IS NULL")}, f"{tmp_path}/communities_by_references")
    for name in ("communities", "flairs", "subscriptions", "posts", "comments", "votes"):
        same(name, "communities")
    forum.purge_old_posts(spark, small, out=f"{tmp_path}/posts")
    delete_rows(t, DECLARED, {"posts": t["posts"].where(F.col("created_at") < F.lit("2024-04-01").cast("timestamp_ntz"))}, f"{tmp_path}/posts_by_references")
    for name in ("posts", "comments", "votes"):
        same(name, "posts")
