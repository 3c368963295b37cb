"""One small forum and one small bank, worked through by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stellate.plans import accounts, bank, bank_views, communities, forum, generate, indicator, marketplace, reports, warehouse
from stellate.sources.storage import replace_table
from tests.helpers import write_export

T = dt.datetime
DAY = T(2025, 1, 10, 9)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is not None, x) for x in r])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Post 10 has four current votes that add up to 2; 11 and 12 have none; 13 has no known author, 14 no known community."""
    vote = lambda i, member, post, seq, value, at: (i, member, post, seq, value, at, at)
    return write_export(spark, str(tmp_path_factory.mktemp("forum")), {
        "members": [(m, f"m{m}", None, None, DAY, "deleted" if m == 4 else "active", -1 if m == 2 else 0) for m in (1, 2, 3, 4)],
        "communities": [(1, "a", None, DAY, False, 0), (2, "b", None, DAY, False, 0)],
        "flairs": [(5, 1, "x", None), (6, 1, "y", None), (7, 2, "z", None)],
        "posts": [(10, 1, 1, 6, "ten", None, "text", DAY, 7), (11, 2, 1, None, "eleven", None, "text", DAY, 3), (12, 3, 2, 7, "twelve", None, "text", T(2025, 2, 1), None),
                  (13, 9, 1, None, "no author", None, "text", DAY, 50), (14, 1, 99, None, "no community", None, "text", DAY, 50)],
        # Comment 10|1 was edited a day later, which makes that its day.
        "comments": [(10, 1, 2, "old", DAY, 0, 0), (10, 1, 2, "new", T(2025, 1, 11), 0, 0), (10, 2, 3, "c", DAY, 0, 0), (12, 1, 1, "d", T(2025, 2, 3), 0, 0)],
        "votes": [vote(1, 1, 10, None, 1, DAY), vote(2, 2, 10, None, 1, DAY), vote(3, 2, 10, None, -1, T(2025, 2, 5)), vote(4, 3, 10, None, 1, T(2025, 1, 12)),
                  vote(5, 4, 10, None, 1, DAY), vote(6, 1, 10, 1, -1, T(2025, 1, 20)), vote(7, 3, 11, None, 5, DAY), vote(8, 8, 11, None, 1, DAY)],
        "subscriptions": [(1, 1, DAY), (1, 2, DAY), (2, 1, DAY), (2, 1, T(2025, 3, 1)), (3, 2, DAY), (4, 1, DAY), (4, 2, DAY), (8, 1, DAY)],
    })


def test_daily_facts(spark, root):
    assert rows(warehouse.fact_post_daily(spark, root)) == [
        # day, community, post, author, flair, score, comments and votes of that day
        (20250110, 1, 1, 1, 2, 2, 1, 2), (20250110, 1, 2, 2, None, 3, 0, 0), (20250201, 2, 3, 3, 3, None, 0, 0)]


def test_reports_over_the_daily_facts(spark, root):
    assert rows(reports.report_top_posts(spark, root)) == [(1, 11, 1, "eleven", 3), (2, 10, 1, "ten", 2)]
    assert [r.post_id for r in reports.report_top_posts(spark, root, k=1).collect()] == [11]
    assert rows(reports.report_score_by_community(spark, root)) == [(None, 3, 5, 2.5), (1, 2, 5, 2.5), (2, 1, None, None)]


def test_warehouse_counts_and_orphan_dates(spark, root):
    assert dict(rows(warehouse.load_warehouse(spark, root))) == {
        "dim_date": 365, "dim_user": 4, "dim_sub": 2, "dim_flair": 3, "dim_post": 5, "dim_comment": 3, "fact_post_vote": 4, "fact_comment_vote": 1, "fact_post_daily": 3}
    assert rows(warehouse.fact_orphan_dates(spark, root, "2025-01-01", "2025-01-31")) == [("fact_post_daily", 20250201, 1), ("fact_post_vote", 20250205, 1)]


def test_subtotals_replace_a_lasting_table(spark, root, tmp_path):
    month, year = [(3, 3, 3), (1, -1, 1)], (4, 2, 4)
    want = [(y, m, c, *v) for c in (None, 1) for y, m, v in [(2025, 1, month[0]), (2025, 2, month[1]), (2025, None, year), (None, None, year)]]
    load = lambda: reports.report_votes_subtotals(spark, root, table="votes_subtotals_test", out=str(tmp_path))
    key = lambda r: [(x is not None, x) for x in r]
    assert rows(load()) == rows(load()) == sorted(want, key=key)
    broken = spark.table("votes_subtotals_test").withColumn("year", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, "votes_subtotals_test", str(tmp_path))
    assert rows(spark.table("votes_subtotals_test")) == sorted(want, key=key)
    spark.sql("DROP TABLE votes_subtotals_test")


def test_karma_and_purged_members(spark, root, tmp_path):
    assert rows(forum.refresh_karma(spark, root, out=str(tmp_path))) == [(1, 2, True), (2, -1, False), (3, 0, False), (4, 0, False)]
    assert {r.member_id: r.karma for r in spark.read.parquet(f"{tmp_path}/members").collect()} == {1: 2, 2: -1, 3: 0, 4: 0}
    # Member 4 wrote nothing and goes, with the vote on post 10.
    assert rows(forum.purge_members(spark, root, out=str(tmp_path / "purge"))) == [(10, 1)]
    read = lambda name: spark.read.parquet(f"{tmp_path}/purge/{name}")
    assert {r.member_id for r in read("members").collect()} == {1, 2, 3} and read("votes").count() == 7
    assert {r.post_id: r.score for r in read("posts").collect()} == {10: 1, 11: 3, 12: None, 13: 50, 14: 50}


def test_communities_by_their_subscribers(spark, root):
    assert rows(communities.related_communities(spark, root)) == [(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)]
    assert rows(forum.approx_distinct_voters_by_community(spark, root)) == [(1, 4.0)]


def test_a_busy_subscriber_brings_no_row_for_each_pair_of_communities(spark, tmp_path):
    day, n = dt.datetime(2025, 1, 1), 150
    busy = write_export(spark, str(tmp_path), {
        "members": [(1, "m", None, None, day, "active", 0)], "communities": [(c, f"c{c}", None, day, False, 0) for c in range(n)],
        "subscriptions": [(1, c, day) for c in range(n)]})
    found = communities.related_communities(spark, busy, k=2, out=f"{tmp_path}/out")
    assert rows(found)[:3] == [(0, 1, 1, 1, 1.0), (0, 2, 2, 1, 1.0), (1, 1, 0, 1, 1.0)] and found.count() == 2 * n
    assert sum(spark.read.parquet(str(p)).count() for p in (tmp_path / "out").iterdir()) <= 5 * n


def test_samples_are_repeatable_whole_and_fair(spark):
    from stellate.operators.sampling import sample_per_group
    table = spark.range(70).selectExpr("id % 3 AS g", "id").where("g != 2 OR id = 2")
    draw = lambda df, seed: rows(sample_per_group(df, ["g"], ["id"], 5, seed).select("g", "draw", "id"))
    first = draw(table, 1)
    assert first == draw(table.repartition(7), 1) == sorted(draw(table.where("g = 0"), 1) + draw(table.where("g != 0"), 1)) != draw(table, 2)
    assert [(g, d) for g, d, _ in first] == [(g, d) for g in (0, 1) for d in range(1, 6)] + [(2, 1)]
    times = {i: 0 for i in range(0, 70, 3)}
    for seed in range(60):
        for r in sample_per_group(table.where("g = 0"), ["g"], ["id"], 12, seed).collect():
            times[r.id] += 1
    assert all(15 <= n <= 45 for n in times.values())  # 30 each are expected


def test_generated_posts_and_comments(spark, tmp_path):
    root = write_export(spark, str(tmp_path), {
        "members": [(m, "m", None, None, DAY, None, 0) for m in (3, 5, 8)], "communities": [(2, "a", None, DAY, False, 0), (4, "b", None, DAY, False, 0)],
        "flairs": [(9, 2, None, None), (6, 2, None, None)], "posts": [(-2, 3, 2, None, None, None, None, DAY, 0), (7, 3, 2, None, None, None, None, DAY, 0)]})
    posts = generate.gen_posts(spark, root, n=4, now="2025-01-10 09:00:00")
    assert rows(posts.select("post_id", "user_id", "community_id", "flair_id", "title", "content", "type", "score", "created_at")) == [
        (1, 3, 2, 6, "Post 1", "Body of post 1", "image", 0, DAY), (2, 5, 4, None, "Post 2", "Body of post 2", "link", 0, DAY),
        (3, 8, 2, 6, "Post 3", "Body of post 3", "link", 0, DAY), (4, 3, 4, None, "Post 4", "Body of post 4", "text", 0, DAY)]
    # Ranks are 1 + (post + seq) mod 3, and the remainder of -1 is -1: rank 0 is nobody.
    comments = generate.gen_comments(spark, root, now="2025-01-10 09:00:00")
    assert rows(comments.select("post_id", "seq", "user_id", "content")) == [(-2, 2, 3, "Comment -2-2"), (7, 1, 8, "Comment 7-1"), (7, 2, 3, "Comment 7-2")]


def test_indicator_ranks_and_marketplace_counts(spark, tmp_path):
    sheet = spark.createDataFrame([("A", "5", ".."), ("B", "7.5", "1"), ("C", "5", None)], "country string, y2020 string, y2021 string")
    assert rows(indicator.indicator_ranks(sheet, "country", ["y2020", "y2021"])) == [
        ("A", 2020, 5.0, 2), ("A", 2021, None, None), ("B", 2020, 7.5, 1), ("B", 2021, 1.0, 1), ("C", 2020, 5.0, 2), ("C", 2021, None, None)]
    source = {
        "users": spark.createDataFrame([(1, "u"), (2, "v")], "user_id long, username string"),
        "listings": spark.createDataFrame([(1, 7, "vw", "golf", "x", "car", DAY), (2, 7, "vw", "polo", "x", "car", DAY)],
                                          "listing_id long, dealer_id long, make string, model string, city string, category string, listed_at timestamp_ntz").withColumn("price", F.lit(1)),
        "views": spark.createDataFrame([(1, 1, DAY), (2, 1, DAY), (2, 1, T(2025, 1, 11)), (2, 9, DAY)], "user_id long, listing_id long, viewed_at timestamp_ntz"),
        "favourites": spark.createDataFrame([(1, 2, DAY), (5, 2, DAY)], "user_id long, listing_id long, saved_at timestamp_ntz")}
    loaded = marketplace.load_marketplace(spark, source, str(tmp_path))
    assert dict(rows(marketplace.marketplace_counts(loaded))) == {
        "dim_date": 365, "dim_user": 2, "dim_dealer": 1, "dim_car": 2, "dim_city": 1, "dim_category": 1, "fact_ads": 2, "fact_views": 2, "fact_favourites": 1}
    assert rows(loaded["fact_views"].select("date_key", "view_count", "viewers")) == [(20250110, 2, 2), (20250111, 1, 1)]


@pytest.fixture(scope="module")
def bank_root(spark, tmp_path_factory):
    """A dollar is worth 2 at home and a euro 4 on the days used; the pound has no rate."""
    return write_export(spark, str(tmp_path_factory.mktemp("bank")), {
        "currencies": [(10, "BGN", "lev", False), (2, "EUR ", "euro", False), (3, "USD", "dollar", False), (4, "GBP", "pound", False)],
        "exchange_rates": [(c, day, 0.5, sell) for day in ("10.01.2025", "11.02.2025") for c, sell in ((2, 4.0), (3, 2.0))],
        "holders": [(c, c, "a", "b", "n", 0 if c == 4 else 1) for c in (1, 2, 3, 4, 5)],
        "cards": [(1, "9000000000000000007  ", "1", T(2024, 1, 1), 1), (2, "2", "2", T(2031, 1, 1), 1)],
        "accounts": [(1, "AA1", D("100"), 1, 1, 1, 2, 1, 1), (2, "AA2", D("50"), 1, 2, 1, 3, 2, 1), (3, "AA3", D("9"), 1, 1, 1, 4, 1, 1), (4, "AA4", D("7"), 1, 1, 1, 10, 1, 0)],
        "transactions": [(1, 1, "aa2 ", D("8"), 3, DAY, 1), (2, 1, "AA1", D("1"), 2, T(2025, 2, 11), 1), (3, 2, "ZZ", D("3"), 4, DAY, 1), (4, 2, "ZZ", D("3"), 3, DAY, 0),
                         (5, 9, "AA2", D("5"), 2, T(2025, 2, 11), 1), (6, 1, "ZZ", None, 2, DAY, 1)],
    })


def test_transfers_and_statements(spark, bank_root, tmp_path):
    # 8 dollars are 4 euros for the sender; 1 euro goes from account 1 to itself; 5 euros are 10 dollars.
    got = rows(bank.post_transfers(spark, bank_root, out=str(tmp_path)))
    assert got == [(1, D("5"), D("1"), 0, D("96")), (2, D("0"), D("18"), 1, D("68")), (3, D("0"), D("0"), 0, D("9")), (4, D("0"), D("0"), 0, D("7"))]
    assert {r.account_id: r.balance for r in spark.read.parquet(f"{tmp_path}/accounts").collect()} == {1: 96, 2: 68, 3: 9, 4: 7}
    assert [(r.transaction_id, r.side) for r in spark.read.parquet(f"{tmp_path}/skipped").collect()] == [(3, "debit")]
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert rows(accounts.monthly_statements(spark, bank_root)) == [
        (1, january, D("100"), D("4"), D("0"), D("96")), (1, february, D("96"), D("1"), D("1"), D("96")),
        (2, january, D("50"), D("0"), D("8"), D("58")), (2, february, D("58"), D("0"), D("10"), D("68"))]


def test_sql_reads_the_card_view_and_converts(spark, bank_root):
    assert rows(bank_views.expired_card_exposure(spark, bank_root, day="2025-01-10")) == [("EUR ", 1, 1, D("100"), D("400")), ("GBP", 1, 1, D("9"), D("0"))]
    ask = "SELECT convert_amount(CAST(3 AS DECIMAL(19,4)), 'usd', DATE'2025-01-10', side) FROM VALUES ('buy'), ('sell') AS t(side)"
    assert rows(spark.sql(ask)) == [(D("1.5"),), (D("6"),)]


def test_accounts_are_opened_once_for_those_without(spark, bank_root, tmp_path):
    for _ in range(2):
        got = rows(accounts.open_accounts(spark, bank_root, out=str(tmp_path)))
        assert got == [(3, 3, "9000000000000000008", 0, 5, "BG00OPEN00000000000001", D("0"), 1, 7), (5, 4, "9000000000000000009", 0, 6, "BG00OPEN00000000000002", D("0"), 1, 8)]
    new = {name: spark.read.parquet(f"{tmp_path}/{name}_appended") for name in ("cards", "accounts", "transactions")}
    assert [df.count() for df in new.values()] == [2, 2, 2]
    assert rows(new["transactions"].select("account_id", "amount", "currency_id", "receiver_iban", "state")) == [(a, D("5"), 10, bank.WELCOME_IBAN, 1) for a in (5, 6)]
    assert rows(new["accounts"].select("client_id", "card_id")) == [(3, 3), (5, 4)]
    with pytest.raises(ValueError, match="length"):
        accounts.open_accounts(spark, bank_root, welcome_iban="X" * 35)


def test_declared_tables_fill_in_what_is_omitted(spark, tmp_path):
    from stellate.operators.declared import column_values, create_table
    from stellate.sources.tables import DECLARED
    given = spark.createDataFrame([(1, None)], "member_id long, status string")
    row = given.select(*[c.alias(n) for n, c in column_values(DECLARED["members"], given.columns, F.lit(DAY)).items()]).first()
    assert (row.member_id, row.status, row.karma, row.created_at, row.username) == (1, None, 0, DAY, None)
    create_table(spark, DECLARED["members"], str(tmp_path / "members"), "members_test")
    spark.sql("INSERT INTO members_test (member_id, karma) VALUES (1, NULL)")
    row = spark.table("members_test").first()
    assert (row.member_id, row.status, row.karma) == (1, "active", None) and row.created_at is not None
    spark.sql("DROP TABLE members_test")
