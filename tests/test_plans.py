"""Physical plans stay on built-in operators: no Python UDF, no Cartesian product or nested-loop join,
and no window without a partition key except over bounded inputs (per-partition counts, the top k)."""

from __future__ import annotations

import pytest

from stellate.plans import bank, forum, forum_quality, reports, warehouse

JOBS = {
    "convert_amount": bank.convert_amount,
    "account_statement_bgn": bank.account_statement_bgn,
    "active_cards": bank.active_cards,
    "post_transfers": bank.post_transfers,
    "refresh_post_scores": forum.refresh_post_scores,
    "post_daily_activity": forum.post_daily_activity,
    "approx_daily_active_members": forum.approx_daily_active_members,
    "report_activity_by_member": reports.report_activity_by_member,
    "validate_forum_tables": forum_quality.validate_forum_tables,
    "fact_post_daily": warehouse.fact_post_daily,
    "report_score_by_community": reports.report_score_by_community,
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_uses_builtin_operators(spark, small, name):
    df = JOBS[name](spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, f"{name} has an unpartitioned window: {line}"


def test_statement_filter_reaches_the_scan(spark, small):
    plan = bank.account_statement(spark, small, account_id=7)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("account_id" in line and "EqualTo" in line for line in scans if "PushedFilters" in line)
