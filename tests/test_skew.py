"""Jobs stay exact when one visitor and one visit hold a third of all rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.plans import cleaning, merge, model, pipeline, profiling, reports, stored_model, visits
from clickmart.session import work_dir
from clickmart.sources.schemas import ALL_SESSIONS, ANALYTICS, OLD_PRICE_LIST, PRODUCTS, SALES_BY_SKU, SALES_REPORT
from clickmart.sources.tables import raw_tables, stage, table_path

from oracle import assert_same_rows

HOT = "0000000000000000001"


def _hit(i: int) -> tuple:
    # Made-up hits: every third row belongs to one hot visitor's single visit.
    hot = i % 3 == 0
    visitor = HOT if hot else f"{i % 97:019d}"
    visit = 1_470_000_000 if hot else 1_470_000_000 + i % 211
    buy = i % 7 == 0
    values = {
        "fullvisitorid": visitor, "channelgrouping": ["Direct", "Referral"][i % 2],
        "time": i, "country": ["Veloria", "(not set)"][i % 5 == 0],
        "city": ["Emberfield", "not available in demo dataset"][i % 4 == 0],
        "totaltransactionrevenue": Decimal(1_000_000 + i * 10_000) if buy else None,
        "pageviews": 1 + i % 5, "visitid": visit,
        "date": dt.date(2017, 1, 1) if hot else dt.date(2017, 1, 1 + i % 28),
        "type": "PAGE", "productquantity": 1 + i % 3 if buy else None,
        "productprice": Decimal(2_500_000), "productsku": f"SK{i % 13:04d}",
        "v2productcategory": ["Home/Bags/", "Home/Office/Pens/"][i % 2],
    }
    return tuple(values.get(f.name) for f in ALL_SESSIONS.fields)


def _impression(i: int) -> tuple:
    # Made-up impressions: a crawler holds a third, many rows re-sent.
    crawler = i % 3 == 0
    visitor = HOT if crawler else f"{i % 97:019d}"
    visit = 1_480_000_000 + (0 if crawler else i % 50)
    buy = i % 11 == 0
    values = {
        "visitnumber": 1, "visitid": visit, "visitstarttime": visit,
        "date": dt.date(2017, 2, 1 + i % 20), "fullvisitorid": visitor,
        "channelgrouping": "Direct", "socialengagementtype": "Not Socially Engaged",
        "units_sold": str(1 + i % 4) if buy else None, "pageviews": 2,
        "timeonsite": str(30 + i % 3), "revenue": str(3_000_000) if buy and i % 2 else None,
        "unit_price": 2_000_000,
    }
    return tuple(values.get(f.name) for f in ANALYTICS.fields)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    hits = [_hit(i) for i in range(3000)]
    spark.createDataFrame(hits + hits[:30], ALL_SESSIONS).write.parquet(
        table_path(folder, "all_sessions"))
    spark.createDataFrame([_impression(i % 1500) for i in range(6000)], ANALYTICS).write.parquet(
        table_path(folder, "analytics"))
    spark.createDataFrame([(f"SK{i:04d}", f"Item {i}", 10, 5 + i, 3 + i, None, None)
                           for i in range(10)], PRODUCTS).write.parquet(
        table_path(folder, "products"))
    spark.createDataFrame([(f"SK{i:04d}", 10) for i in range(12)], SALES_BY_SKU).write.parquet(
        table_path(folder, "sales_by_sku"))
    spark.createDataFrame([], SALES_REPORT).write.parquet(table_path(folder, "sales_report"))
    spark.createDataFrame([], "file_name string, line_no long, line string").write.parquet(
        table_path(folder, "session_export_lines"))
    spark.createDataFrame([], OLD_PRICE_LIST).write.parquet(table_path(folder, "old_price_list"))
    return folder


CASES = [
    (jobs.revenue_by_city, reports.REVENUE_BY_CITY_SQL),
    (jobs.avg_session_quantity_by_country, reports.AVG_SESSION_QUANTITY_BY_COUNTRY_SQL),
    (jobs.geo_summary, reports.GEO_SUMMARY_SQL),
    (jobs.buyer_pageview_lift, reports.BUYER_PAGEVIEW_LIFT_SQL),
    (jobs.products_viewed_by_visitor, reports.PRODUCTS_VIEWED_BY_VISITOR_SQL),
    (jobs.build_visitors, cleaning.BUILD_VISITORS_SQL),
    (jobs.prune_analytics, cleaning.PRUNE_ANALYTICS_SQL),
    (jobs.visits_per_visitor, profiling.VISITS_PER_VISITOR_SQL),
    (jobs.find_duplicate_keys, profiling.FIND_DUPLICATE_KEYS_SQL),
    (jobs.column_disagreement, profiling.COLUMN_DISAGREEMENT_SQL),
    (jobs.analytics_new_transactions, merge.ANALYTICS_NEW_TRANSACTIONS_SQL),
    (jobs.validate_clean_model, pipeline.VALIDATE_CLEAN_MODEL_SQL),
]


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0].__name__)
def test_hot_key_results_match_reference_sql(spark, skewed_dir, case):
    job, sql = case
    assert_same_rows(job(spark, skewed_dir), skewed_dir, sql)


def test_hot_visit_actions_link_once(spark, skewed_dir):
    actions = jobs.build_actions(spark, skewed_dir)
    rows = actions.collect()
    assert sorted(r.actionid for r in rows) == list(range(1, 3001))
    hot = [r.sessionid for r in rows if r.visitid == 1_470_000_000]
    assert len(hot) >= 1000 and len(set(hot)) > 1


@pytest.fixture()
def split_small_partitions(spark):
    """Adaptive execution with its thresholds scaled down to the test's rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_adaptive_execution_splits_hot_joins(spark, skewed_dir, split_small_partitions):
    """One visit holds a third of the hits, one crawler a third of analytics."""
    t = raw_tables(spark, skewed_dir)
    hits = stage(cleaning.keyed_hits(t.all_sessions), "hits")
    sessions = stage(cleaning.sessions_from_hits(hits), "sessions")
    # Enough distinct rows to be worth splitting, in several files: one file's rows stay together.
    analytics = (t.analytics.withColumn("more", F.explode(F.sequence(F.lit(1), F.lit(20))))
                 .withColumn("visitnumber", F.col("visitnumber") + F.col("more")).drop("more").repartition(8))
    analytics.write.parquet(path := work_dir(spark, "analytics"))
    analytics = spark.read.parquet(path)
    for df in (cleaning.actions_from_hits(hits, sessions), cleaning.prune_analytics(analytics, t.all_sessions),
               merge.analytics_new_visits(analytics, t.all_sessions)):
        assert "skew=true" in _final_plan(df)


def test_merge_never_gathers_visit_days_by_visitor(spark, skewed_dir, split_small_partitions, monkeypatch):
    """Else one task holds all days of a crawler."""
    plans = {}

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, label)

    monkeypatch.setattr(stored_model, "stage", watched)
    jobs.merge_analytics(spark, skewed_dir)
    assert "hashpartitioning(visitid" in plans["new-session-rows"]
    assert "hashpartitioning(fullvisitorid" not in plans["new-session-rows"]


def test_rows_of_new_visits_are_found_without_sorting(spark, skewed_dir, split_small_partitions):
    """Else one task holds all rows of a crawler."""
    t = raw_tables(spark, skewed_dir)
    plan = _final_plan(model.new_visit_rows(t.analytics, t.all_sessions))
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_repeated_rows_are_merged_before_visits_are_sorted(spark, skewed_dir):
    t = raw_tables(spark, skewed_dir)
    plan = visits.combine_visit_sources(t.all_sessions, t.analytics)._jdf.queryExecution().optimizedPlan().toString()
    # Rows and purchases of either source, then the visits.
    assert plan.count("Aggregate [") == 5
