"""Hand-derived cases: conversion, statements, the card delete guard, votes and scores.

All rows here are made up for the tests; the rate values are the published September 2024 quotes used by
the reference seed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stellate.plans import bank, forum, reports
from tests.helpers import write_export

D = Decimal
T = dt.datetime


@pytest.fixture(scope="module")
def bank_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bank"))
    return write_export(spark, root, {
        "currencies": [(1, "BGN", "lev", False), (2, "EUR", "euro", False), (3, "USD", "dollar", False),
                       (4, "GBP", "pound", False)],
        # sell is BGN per unit, buy its reciprocal; one malformed and one duplicated quote
        "exchange_rates": [(4, "02.09.2024", 0.4306, 2.32234), (3, "02.09.2024", 0.56554, 1.76822),
                           (4, "31.02.2024", 0.5, 2.0), (3, "02.09.2024", 0.5, 1.5)],
        "accounts": [(1, "BG00TEST0001", D("12000.0000"), 1, 1, 1, 1, 1, 1),
                     (2, "BG00TEST0002", D("15000.0000"), 1, 2, 2, 2, 3, 1)],
        "transactions": [(1, 1, "XX01", D("100.0000"), 4, T(2024, 9, 2, 10), 1),
                         (2, 1, "XX02", D("200.0000"), 3, T(2024, 9, 2, 11), 1),
                         (3, 2, "XX03", D("50.0000"), 4, T(2024, 9, 11, 9), 1),
                         (4, 2, "XX04", None, 4, T(2024, 9, 2, 9), 1),
                         (5, 2, "XX05", None, 2, T(2024, 9, 2, 9), 1),
                         (6, 1, "XX06", D("300.0000"), 1, T(2023, 2, 1), 1)],
        "cards": [(1, "4000000000000001", "111", T(2031, 12, 31), 0),
                  (2, "4000000000000002", "222", T(2020, 12, 31), 0),
                  (3, "4000000000000003", "333", T(2021, 12, 31), 0)],
    })


def test_convert_amount_golden(spark, bank_root):
    got = {r.transaction_id: r for r in bank.convert_amount(spark, bank_root).collect()}
    assert (got[1].converted_sell, got[1].converted_buy) == (D("232.2340"), D("43.0600"))
    assert (got[2].converted_sell, got[2].converted_buy) == (D("353.6440"), D("113.1080"))
    assert got[3].rate_found is False and got[3].converted_sell == D("0.0000")
    assert got[4].rate_found is True and got[4].converted_sell is None
    assert got[5].rate_found is False and got[5].converted_buy == D("0.0000")
    assert got[6].converted_buy == D("0.0000")


def test_statement_bgn_passes_bgn_through_and_converts_on_buy(spark, bank_root):
    got = {r.transaction_id: r.amount for r in bank.account_statement_bgn(spark, bank_root).collect()}
    assert got[6] == D("300.0000")
    assert got[1] == D("43.0600")
    sell = {r.transaction_id: r.amount for r in bank.account_statement_bgn(spark, bank_root, side="sell").collect()}
    assert sell[1] == D("232.2340")


def test_one_account_statement(spark, bank_root):
    rows = bank.account_statement(spark, bank_root, account_id=2).collect()
    assert {r.transaction_id for r in rows} == {3, 4, 5}


def test_delete_expired_cards_refuses_whole_request(spark, bank_root):
    rows = {r.card_id: r for r in bank.delete_expired_cards(spark, bank_root, now="2025-06-01 12:00:00").collect()}
    assert rows[1].still_valid and not rows[2].still_valid
    assert rows[3].referenced and not rows[2].referenced
    assert not any(r.deleted for r in rows.values())


def test_delete_expired_card_passes_when_nothing_blocks(spark, tmp_path):
    root = write_export(spark, str(tmp_path), {
        "cards": [(2, "4000000000000002", "222", T(2020, 12, 31), 0), (9, "4000000000000009", "999", T(2030, 1, 1), 1)],
        "accounts": [(1, "BG00TEST0001", D("1.0000"), 1, 1, 1, 1, 9, 1)],
    })
    rows = bank.delete_expired_cards(spark, root, out=f"{root}/out").collect()
    assert [(r.card_id, r.deleted) for r in rows] == [(2, True)]
    assert [r.card_id for r in spark.read.parquet(f"{root}/out/cards").collect()] == [9]


def test_welcome_transactions_ids_and_unknown_currency(spark, bank_root, tmp_path):
    rows = bank.welcome_transactions(spark, bank_root, out=str(tmp_path)).collect()
    assert sorted((r.account_id, r.transaction_id, r.amount) for r in rows) == [(1, 7, D("5.0000")), (2, 8, D("5.0000"))]
    assert all(r.receiver_iban == bank.WELCOME_IBAN for r in rows)


@pytest.fixture(scope="module")
def vote_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("forum"))
    return write_export(spark, root, {
        "members": [(1, "ann", None, None, T(2024, 1, 1), "active", 0), (2, "bob", None, None, T(2024, 1, 1), "active", 0)],
        "posts": [(10, 1, 1, None, "p", "c", "text", T(2024, 1, 2), 7), (11, 2, 1, None, "q", "c", "text", T(2024, 1, 2), None)],
        "comments": [(10, 1, 2, "x", T(2024, 1, 3), 4, 0)],
        # +1, then -1, then an invalid 5 by member 1 on post 10; a repeated delivery; a late, older request
        "votes": [(1, 1, 10, None, 1, T(2024, 2, 1), T(2024, 2, 1)),
                  (2, 1, 10, None, -1, T(2024, 2, 2), T(2024, 2, 2)),
                  (3, 1, 10, None, 5, T(2024, 2, 3), T(2024, 2, 3)),
                  (2, 1, 10, None, -1, T(2024, 2, 2), T(2024, 2, 2)),
                  (4, 2, 10, None, 1, T(2024, 1, 15), T(2024, 3, 1)),
                  (5, 3, 11, None, 1, T(2024, 2, 1), T(2024, 2, 1)),
                  (6, 2, 10, 1, 1, T(2024, 2, 1), T(2024, 2, 1))],
    })


def test_vote_upsert_keeps_last_valid_request(spark, vote_root, tmp_path):
    rows = {(r.member_id, r.post_id): r for r in forum.apply_post_votes(spark, vote_root, out=str(tmp_path)).collect()}
    assert set(rows) == {(1, 10), (2, 10)}
    assert rows[(1, 10)].value == -1 and rows[(1, 10)].vote_id == 2
    rejected = {r.vote_id: r.reason for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {3: "invalid_value", 5: "unknown_member"}


def test_refresh_scores_touched_only(spark, vote_root, tmp_path):
    rows = {r.post_id: (r.score, r.touched) for r in forum.refresh_post_scores(spark, vote_root, out=str(tmp_path)).collect()}
    assert rows == {10: (0, True), 11: (None, False)}
    posts = spark.read.parquet(f"{tmp_path}/posts")
    assert {r.post_id: r.score for r in posts.collect()} == {10: 0, 11: None} and {"title", "created_at", "touched"} <= set(posts.columns)
    comments = {(r.post_id, r.seq): (r.score, r.touched) for r in forum.refresh_comment_scores(spark, vote_root, out=str(tmp_path / "c")).collect()}
    assert comments == {(10, 1): (1, True)}


def test_transaction_inserts_name_the_first_broken_rule_and_are_not_repeated(spark, bank_root, tmp_path):
    rows = [(1, 1, "XX01", D("9.0000"), 1), (2, 1, "Y" * 35, D("9.0000"), 1), (3, 1, "Y" * 35, None, 1), (4, 8, "XX01", D("9.0000"), 1),
            (5, 2, "Y" * 34 + "  ", D("1.0000"), 3)]
    requests = spark.createDataFrame(rows, "request_id long, account_id long, receiver_iban string, amount decimal(19,4), currency_id long")
    want = {1: (7, None), 2: (None, "length"), 3: (None, "not_null"), 4: (None, "foreign_key"), 5: (8, None)}
    for _ in range(2):
        got = bank.insert_transactions(spark, bank_root, requests, out=str(tmp_path)).collect()
        assert {r.request_id: (r.transaction_id, r.violation) for r in got} == want
        assert spark.read.parquet(f"{tmp_path}/transactions_appended").count() == 2
    late = bank.insert_transactions(spark, bank_root, requests.limit(1).withColumn("request_id", F.lit(6).cast("long")), out=str(tmp_path))
    assert late.first().transaction_id == 9


def test_balances_without_a_rate_count_as_asked(spark, tmp_path):
    root = write_export(spark, str(tmp_path), {
        "currencies": [(1, "BGN", "lev", False), (2, "EUR", "euro", False), (3, "eur ", "digital euro", True)],
        "exchange_rates": [(2, "02.06.2025", 0.5, 1.5), (3, "02.06.2025", 0.25, 2.0)],
        "holders": [(i, i, "a", "b", "n", 1) for i in (1, 2, 3)],
        "accounts": [(1, "A", D("10"), 1, 1, 1, 2, 1, 1), (2, "B", D("5"), 1, 1, 1, 1, 1, 0), (3, "C", D("7"), 1, 2, 1, 9, 1, 1)],
    })
    total = lambda **how: {r.client_id: (r.accounts, r.missing, r.total_bgn) for r in bank.holder_balances(spark, root, **how).collect()}
    assert total() == {1: (2, 0, D("25.0000")), 2: (1, 1, D("0.0000")), 3: (0, 0, D("0.0000"))}
    assert total(side="buy", on_missing="null") == {1: (2, 0, D("7.5000")), 2: (1, 1, None), 3: (0, 0, D("0.0000"))}
    with pytest.raises(Exception, match="no rate for currency"):
        total(on_missing="error")


def test_community_report_has_a_total_over_no_posts(spark, tmp_path):
    tables = {name: [] for name in ("members", "communities", "flairs", "posts", "comments", "votes")}
    rows = reports.report_score_by_community(spark, write_export(spark, str(tmp_path), tables)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, None, None)]
