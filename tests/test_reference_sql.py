"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stellate.plans import bank, bank_quality, communities, forum, forum_quality, generate, reports, warehouse
from stellate.plans.bank_sql import ACCOUNTS_BY_NAME_SQL
from stellate.plans.forum_sql import ADD_POST_SQL
from stellate.plans.sql import reference_sql
from stellate.sources.tables import read_raw, read_tables
from stellate.streaming import jobs as streams
from tests.oracle import assert_same, duck

JOBS = {}
for module in (bank, bank_quality, communities, forum, forum_quality, generate, reports, warehouse, streams):
    for name in reference_sql():
        if hasattr(module, name) and callable(getattr(module, name)):
            JOBS[name] = getattr(module, name)
JOBS.pop("accounts_by_name", None)


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, medium, con, name):
    assert_same(JOBS[name](spark, medium), con, reference_sql()[name])


def test_accounts_by_name_matches_reference_sql(spark, medium, con):
    pairs = read_raw(spark, medium, "holders").selectExpr("first_name AS first", "last_name AS last").distinct()
    assert_same(bank.accounts_by_name(spark, medium, pairs), con, ACCOUNTS_BY_NAME_SQL)


def test_add_post_matches_reference_sql(spark, medium, con, tmp_path):
    t = read_tables(spark, medium, ["members", "communities", "posts"])
    requests = t["posts"].selectExpr("post_id AS request_id", "member_id", "community_id", "title", "content")
    got = forum.add_posts(spark, requests, t["members"], t["communities"], t["posts"], str(tmp_path))
    assert_same(got, con, ADD_POST_SQL)
