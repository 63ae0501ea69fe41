"""The whole flow and the findings report agree with the individual jobs."""

from __future__ import annotations

from clickmart import jobs

from oracle import run_sql


def test_normalize_all_counts_every_clean_table(spark, medium_dir):
    summary = {r.table_name: r for r in jobs.normalize_all(spark, medium_dir).collect()}
    assert set(summary) == {"visitors", "sessions", "actions", "transactions", "products", "sales"}
    assert summary["visitors"].rows == jobs.build_visitors(spark, medium_dir).count()
    assert summary["actions"].rows == jobs.build_actions(spark, medium_dir).count()
    assert summary["products"].rows == jobs.build_products(spark, medium_dir).count()
    assert summary["sales"].rows == jobs.build_sales(spark, medium_dir).count()
    new_tx = jobs.analytics_new_transactions(spark, medium_dir).count()
    assert summary["transactions"].rows == jobs.build_transactions(spark, medium_dir).count() + new_tx
    assert summary["sessions"].rows == (jobs.build_sessions(spark, medium_dir).count()
                                        + jobs.merge_analytics(spark, medium_dir).count())
    for row in summary.values():
        assert row.key_violations == 0


def test_normalize_all_writes_the_six_tables(spark, small_dir, scratch):
    jobs.normalize_all(spark, small_dir, output_dir=scratch).collect()
    for name in ("visitors", "sessions", "actions", "transactions", "products", "sales"):
        assert spark.read.parquet(f"{scratch}/{name}.parquet").count() > 0


def test_quality_report_carries_each_check(spark, medium_dir):
    found = {(r.check, r.subject, r.metric): r.value
             for r in jobs.data_quality_report(spark, medium_dir).collect()}
    _, orphans = run_sql(medium_dir, """SELECT count(DISTINCT productsku) FROM all_sessions
        WHERE productsku NOT IN (SELECT sku FROM products)""")
    assert found[("orphan_skus", "all_sessions", "orphan_skus")] == orphans[0][0]
    _, rows = run_sql(medium_dir, "SELECT count(*), count(DISTINCT fullvisitorid) FROM analytics")
    assert found[("source_profile", "analytics", "rows")] == rows[0][0]
    assert found[("source_profile", "analytics", "visitors")] == rows[0][1]
    _, dup = run_sql(medium_dir, """SELECT count(*) FROM all_sessions a JOIN (
        SELECT visitid, productsku, time FROM all_sessions GROUP BY 1, 2, 3 HAVING count(*) > 1) k
        USING (visitid, productsku, time)""")
    assert found[("duplicate_hit_keys", "all_sessions", "rows")] == dup[0][0]
    _, refunds = run_sql(medium_dir, """SELECT count(*) FILTER (WHERE productrefundamount IS NULL)
                                        FROM all_sessions""")
    assert found[("nulls", "all_sessions.productrefundamount", "nulls")] == refunds[0][0]
    checks = {c for c, _, _ in found}
    assert {"candidate_key", "redundant_columns", "visitor_overlap", "column_disagreement",
            "date_drift", "raw_keys", "sales_row_agreement", "ranges", "id_prefix_overlap",
            "category_join_fanout", "visitor_ids", "visits_with_several_visitors"} <= checks
