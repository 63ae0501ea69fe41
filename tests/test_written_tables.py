"""Jobs that build a table leave it, whole and readable, in the folder they are given."""

from __future__ import annotations

import pytest

from clickmart import jobs
from clickmart.sources.tables import read_clean, table_path

CLEAN = {"visitors": jobs.build_visitors, "sessions": jobs.build_sessions, "actions": jobs.build_actions,
         "transactions": jobs.build_transactions, "products": jobs.build_products, "sales": jobs.build_sales}
OTHERS = {"analytics_pruned": jobs.prune_analytics, "visits": jobs.combine_visit_sources}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", CLEAN)
def test_clean_tables_are_stored_with_their_declared_schema(spark, small_dir, scratch, name):
    returned = CLEAN[name](spark, small_dir, output_dir=scratch)
    stored = read_clean(spark, scratch, name)
    assert returned.columns == stored.columns
    assert _rows(stored) == _rows(returned) != []


@pytest.mark.parametrize("name", OTHERS)
def test_other_tables_are_stored(spark, small_dir, scratch, name):
    returned = OTHERS[name](spark, small_dir, output_dir=scratch)
    assert _rows(spark.read.parquet(table_path(scratch, name))) == _rows(returned) != []


def test_exports_leave_their_good_rows_and_their_quarantine(spark, medium_dir, scratch):
    rows = jobs.load_session_exports(spark, medium_dir, output_dir=scratch)
    bad = spark.read.parquet(table_path(scratch, "export_quarantine"))
    lines = spark.read.parquet(table_path(medium_dir, "session_export_lines")).where("line_no <> 1")
    assert spark.read.parquet(table_path(scratch, "all_sessions")).count() == rows.count()
    assert bad.columns == ["file_name", "line_no", "line", "reason"]
    assert bad.where("reason IS NULL").count() == 0 < bad.count()
    assert rows.count() + bad.count() == lines.count()
