"""The purchase table matches its definition, and reports on it those on the raw exports."""

from __future__ import annotations

import pytest

from clickmart import jobs
from clickmart.plans import purchases, reports
from clickmart.sources.tables import raw_tables

from oracle import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark, medium_dir):
    return jobs.build_purchase_facts(spark, medium_dir)


def test_one_row_per_purchase_as_defined(facts, medium_dir):
    assert facts.select("transactionid").distinct().count() == facts.count() > 0
    assert_same_rows(facts.drop("transactionid"), medium_dir, purchases.PURCHASE_FACTS_SQL)


@pytest.mark.parametrize("geo", ["city", "country"])
def test_reports_equal_those_on_the_raw_exports(spark, facts, medium_dir, geo):
    t = raw_tables(spark, medium_dir)
    rows = lambda df: sorted(map(str, df.collect()))
    for name in ("revenue_by_geo", "avg_quantity_by_geo", "revenue_share_by_geo"):
        assert rows(getattr(purchases, name)(facts, geo)) == rows(
            getattr(reports, name)(t.all_sessions, t.analytics, geo)), name
    for name in ("categories_by_geo", "product_counts_by_geo", "top_product_by_geo"):
        assert rows(getattr(purchases, name)(facts, geo)) == rows(
            getattr(reports, name)(t.all_sessions, t.products, geo)), name


def test_published_figures_equal_the_reports_on_the_raw_exports(spark, medium_dir):
    assert_same_rows(jobs.publish_reports(spark, medium_dir), medium_dir, purchases.PUBLISH_REPORTS_SQL)
