"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan,
and the approximate distinct count stays within its stated error."""

from __future__ import annotations

import pytest

from clickmart import jobs

from oracle import run_sql

PLANNED = [
    jobs.revenue_by_city, jobs.geo_summary, jobs.revenue_share_by_country,
    jobs.avg_session_quantity_by_city, jobs.top_product_by_country, jobs.categories_by_city,
    jobs.channel_conversion, jobs.product_performance, jobs.build_actions,
    jobs.build_transactions, jobs.load_session_exports, jobs.column_disagreement,
    jobs.visitor_overlap, jobs.match_orphans_by_name, jobs.check_raw_keys,
    jobs.data_quality_report, jobs.prune_analytics, jobs.analytics_new_transactions,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_purchase_filter_is_pushed_into_the_scans(spark, small_dir):
    plan = _plan(jobs.revenue_by_country(spark, small_dir))
    assert "PushedFilters: [Or(IsNotNull(totaltransactionrevenue),IsNotNull(productrevenue))" in plan
    assert "PushedFilters: [Or(IsNotNull(revenue),IsNotNull(units_sold))" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.unique_visitors_by_channel(spark, small_dir))
    assert "ReadSchema: struct<fullvisitorid:string,channelgrouping:string>" in plan


def test_approximate_visitors_within_five_percent(spark, medium_dir):
    got = {r.channelgrouping: r.visitors_estimate
           for r in jobs.approx_unique_visitors_by_channel(spark, medium_dir).collect()}
    _, exact = run_sql(medium_dir, """SELECT channelgrouping, count(DISTINCT fullvisitorid)
                                      FROM analytics GROUP BY channelgrouping""")
    assert set(got) == {c for c, _ in exact}
    for channel, n in exact:
        assert abs(got[channel] - n) <= 0.05 * n, (channel, got[channel], n)


def test_quality_report_shares_its_scans(spark, small_dir):
    """Most checks read stored summaries of visits and products, not the visit tables."""
    scans = [line for line in _plan(jobs.data_quality_report(spark, small_dir)).splitlines() if "Scan parquet" in line]
    assert 0 < sum("/all_sessions.parquet" in line for line in scans) <= 9
    assert 0 < sum("/analytics.parquet" in line for line in scans) <= 7
