"""Visitor, category and purchase rules on small hand-built hit tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType

from clickmart.plans import cleaning, model, reports
from clickmart.sources.schemas import ALL_SESSIONS, ANALYTICS, OLD_PRICE_LIST, PRODUCTS, SALES_BY_SKU, SALES_REPORT

def _typed(value, field):
    if value is not None and isinstance(field.dataType, DecimalType):
        return Decimal(value)
    return value


def hits(spark, rows):
    """Hit-table rows from dicts; unspecified columns are NULL."""
    full = [tuple(_typed(r.get(f.name), f) for f in ALL_SESSIONS.fields) for r in rows]
    return spark.createDataFrame(full, ALL_SESSIONS)


def analytics(spark, rows):
    names = [f.name for f in ANALYTICS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ANALYTICS)


def test_location_fills_gaps_and_nulls_conflicts(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "country": "US", "city": "Reno", "pageviews": 3},
        {"fullvisitorid": "1", "country": "US", "city": "(not set)", "pageviews": 3},
        {"fullvisitorid": "1", "country": "(not set)", "city": "not available in demo dataset",
         "pageviews": 5},
        {"fullvisitorid": "2", "country": "US", "city": "Paris"},
        {"fullvisitorid": "2", "country": "FR", "city": "Paris"},
        {"fullvisitorid": "3", "country": "US", "city": "Reno"},
        {"fullvisitorid": "3", "country": "US", "city": "Elko"},
    ])
    got = {r.fullvisitorid: (r.country, r.city, r.totalviews)
           for r in cleaning.build_visitors(df).collect()}
    assert got == {"1": ("US", "Reno", 8), "2": (None, None, None), "3": ("US", None, None)}


def test_category_picks_longest_path_then_smallest(spark):
    df = hits(spark, [
        {"productsku": "A", "v2productcategory": "Home/Toys/"},
        {"productsku": "A", "v2productcategory": "Home/Bags/"},
        {"productsku": "B", "v2productcategory": "Home/Shop by Brand/"},
        {"productsku": "B", "v2productcategory": "Home/Bags/"},
        {"productsku": "C", "v2productcategory": "(not set)"},
    ])
    got = {r.productsku: r.productcategory for r in model.sku_categories(df).collect()}
    assert got == {"A": "Bags", "B": None, "C": None}


def test_build_products_keeps_unseen_and_adds_no_orphans(spark):
    catalogue = spark.createDataFrame(
        [("A", " Mug", 1, 2, 3, None, None), ("Z", "Hat", 1, 2, 3, None, None)], PRODUCTS)
    df = hits(spark, [{"productsku": "A", "v2productcategory": "Home/Drinkware/"},
                      {"productsku": "Q", "v2productcategory": "Home/Bags/"}])
    got = sorted((r.sku, r.name, r.productcategory)
                 for r in cleaning.build_products(catalogue, df).collect())
    assert got == [("A", " Mug", "Drinkware"), ("Z", "Hat", None)]


def test_build_sales_needs_the_same_total(spark):
    by_sku = spark.createDataFrame([("A", 5), ("B", 7)], SALES_BY_SKU)
    report = spark.createDataFrame(
        [("A", 6, "x", 1, 1, Decimal("0.5"), Decimal("1.0")),
         ("B", 7, "y", 1, 1, Decimal("0.2"), Decimal("0.3"))], SALES_REPORT)
    got = sorted(tuple(r) for r in cleaning.build_sales(by_sku, report).collect())
    assert got == [("A", 5, None, None), ("B", 7, Decimal("0.2000"), Decimal("0.3000"))]


def test_analytics_purchase_fills_revenue_without_tax(spark):
    df = analytics(spark, [
        {"visitid": 10, "fullvisitorid": "1", "units_sold": "3", "unit_price": 4500000,
         "revenue": None},
        {"visitid": 11, "fullvisitorid": "1", "units_sold": "3", "unit_price": 4500000,
         "revenue": "14580000"},
    ])
    got = sorted(r.totaltransactionrevenue for r in model.analytics_purchase_amounts(df).collect())
    assert got == [Decimal("13.50"), Decimal("14.58")]


def test_new_visit_tuples_need_known_visitor_and_new_visit(spark):
    known = hits(spark, [{"fullvisitorid": "1", "visitid": 10}])
    df = analytics(spark, [
        {"visitid": 10, "fullvisitorid": "1", "units_sold": "1", "unit_price": 1},
        {"visitid": 11, "fullvisitorid": "1", "units_sold": "1", "unit_price": 1},
        {"visitid": 11, "fullvisitorid": "1", "units_sold": "1", "unit_price": 1},
        {"visitid": 12, "fullvisitorid": "2", "units_sold": "1", "unit_price": 1},
        {"visitid": 13, "fullvisitorid": "1", "unit_price": 1},
    ])
    got = [(r.visitid, r.fullvisitorid) for r in model.new_visit_purchase_tuples(df, known).collect()]
    assert got == [(11, "1")]


def test_session_quantity_counts_idle_sessions_as_zero(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "visitid": 1, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 1000000, "productquantity": 2},
        {"fullvisitorid": "1", "visitid": 2, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 1000000, "productquantity": 3},
        {"fullvisitorid": "1", "visitid": 3, "city": "Reno", "country": "US"},
    ])
    empty = analytics(spark, [])
    got = reports.avg_session_quantity_by_geo(df, empty, "city").collect()
    assert [(r.city, r.average) for r in got] == [("Reno", Decimal("1.67"))]


def test_avg_quantity_skips_nulls(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "visitid": 1, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 1, "productquantity": 2},
        {"fullvisitorid": "1", "visitid": 2, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 1, "productquantity": 3},
        {"fullvisitorid": "1", "visitid": 3, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 1},
        {"fullvisitorid": "2", "visitid": 4, "city": "Elko", "country": "US",
         "totaltransactionrevenue": 1},
    ])
    got = {r.city: r.average
           for r in reports.avg_quantity_by_geo(df, analytics(spark, []), "city").collect()}
    assert got == {"Reno": 3, "Elko": None}


def test_revenue_share_uses_all_purchases(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "visitid": 1, "city": "Reno", "country": "US",
         "totaltransactionrevenue": 30000000},
        {"fullvisitorid": "2", "visitid": 2, "city": "(not set)", "country": "US",
         "totaltransactionrevenue": 70000000},
    ])
    got = {r.city: r.revenuepercent
           for r in reports.revenue_share_by_geo(df, analytics(spark, []), "city").collect()}
    assert got == {"Reno": Decimal("30.000"), None: Decimal("70.000")}


def test_backorder_lead_time_compares_with_catalogue_mean(spark):
    catalogue = spark.createDataFrame(
        [("A", "a", 10, 1, 10, None, None), ("B", "b", 1, 10, 30, None, None)], PRODUCTS)
    got = [(r.sku, r.compare) for r in reports.backorder_lead_time(catalogue).collect()]
    assert got == [("A", Decimal("-50.00"))]


def test_buyer_pageview_lift_weights_by_purchases(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "visitid": 1, "pageviews": 10, "totaltransactionrevenue": 1},
        {"fullvisitorid": "1", "visitid": 2, "pageviews": 10, "totaltransactionrevenue": 2},
        {"fullvisitorid": "2", "visitid": 3, "pageviews": 4, "totaltransactionrevenue": 1},
        {"fullvisitorid": "3", "visitid": 4, "pageviews": 1},
    ])
    row = reports.buyer_pageview_lift(df, analytics(spark, [])).first()
    assert row.aveviewsconversion == 8.0
    assert abs(row.compare_to_overall - 60.0) < 1e-9


def test_channel_conversion_drops_channels_without_purchase(spark):
    df = hits(spark, [
        {"channelgrouping": "A", "time": 1, "totaltransactionrevenue": 1},
        {"channelgrouping": "A", "time": 2},
        {"channelgrouping": "A", "time": 3},
        {"channelgrouping": "A", "time": 4},
        {"channelgrouping": "B", "time": 5},
        {"channelgrouping": "B", "time": 6},
    ])
    got = [(r.channelgrouping, r.percentconverted)
           for r in reports.channel_conversion(df).collect()]
    assert got == [("A", Decimal("25.00"))]


def test_overrides_win_over_resolved_location_and_category(spark):
    df = hits(spark, [
        {"fullvisitorid": "1", "country": "US", "city": "Reno", "productsku": "A",
         "v2productcategory": "Home/Bags/"},
        {"fullvisitorid": "2", "country": "US", "city": "Elko", "productsku": "B",
         "v2productcategory": "Home/Toys/"},
    ])
    fixes = spark.createDataFrame([("2", "FR", None)], "fullvisitorid string, country string, city string")
    got = {r.fullvisitorid: (r.country, r.city) for r in cleaning.build_visitors(df, fixes).collect()}
    assert got == {"1": ("US", "Reno"), "2": ("FR", None)}
    catalogue = spark.createDataFrame(
        [("A", "a", 1, 1, 1, None, None), ("B", "b", 1, 1, 1, None, None)], PRODUCTS)
    cat_fix = spark.createDataFrame([("B", "Games")], "sku string, productcategory string")
    got = {r.sku: r.productcategory
           for r in cleaning.build_products(catalogue, df, cat_fix).collect()}
    assert got == {"A": "Bags", "B": "Games"}


def test_visitor_id_repair_matches_reference_sql_on_edge_ids(spark, scratch):
    from clickmart.plans import profiling
    from clickmart.sources.tables import table_path

    from oracle import assert_same_rows

    # Made-up ids: plain, leading zeros, exponent forms of either sign, junk and empty.
    ids = ["0123", "7.12345678901E+18", "1.5E+0", "abc", "12e3", "1.50E+1", "1500E-2",
           "15E-1", "0.0E-5", "", "9.9E+40"]
    df = hits(spark, [{"fullvisitorid": i} for i in ids])
    df.write.parquet(table_path(scratch, "all_sessions"))
    for name, schema in (("analytics", ANALYTICS), ("products", PRODUCTS),
                         ("sales_by_sku", SALES_BY_SKU), ("sales_report", SALES_REPORT),
                         ("old_price_list", OLD_PRICE_LIST)):
        spark.createDataFrame([], schema).write.parquet(table_path(scratch, name))
    spark.createDataFrame([], "file_name string, line_no long, line string").write.parquet(
        table_path(scratch, "session_export_lines"))
    stored = spark.read.parquet(table_path(scratch, "all_sessions"))
    assert_same_rows(profiling.normalize_visitor_ids(stored), scratch,
                     profiling.NORMALIZE_VISITOR_IDS_SQL)
