"""Physical plans stay on the JVM: no row-at-a-time Python, no Cartesian products."""

from __future__ import annotations

import pytest

from oracle import job

QUERIES = [
    "campaign_daily_kpis", "hub_user", "lnk_show", "sat_user", "sat_campaign", "sat_show_detail",
    "bsat_show_metrics", "sat_eff_banner_campaign", "shows_with_user_version", "campaign_reach_approx",
    "user_activity_summary", "repeated_feed_rows", "route_topic_messages",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, small, name):
    plan = _plan(job(name)(spark, small))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_city_normalisation_runs_on_distinct_values(spark, small):
    plan = _plan(job("ctr_by_city")(spark, small))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_scan_prunes_columns(spark, small):
    plan = _plan(job("route_topic_messages")(spark, small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "msg_value" in read_schema and "msg_ts" not in read_schema


def test_delivery_filter_reaches_scan(spark, small):
    from vaultline.plans.warehouse import Deliveries
    from vaultline.sources import feeds as fd

    plan = _plan(Deliveries(spark, small, day="2024-03-05").cleansed(fd.SHOWS))
    assert "PushedFilters" in plan and "StringStartsWith(src_file,2024-03-05/)" in plan
