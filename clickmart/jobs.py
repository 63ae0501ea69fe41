"""Runnable jobs: each takes a Spark session and a folder of raw Parquet tables.

Every function reads the raw exports it needs from ``tables_dir`` and returns
the result as a lazy DataFrame; the caller decides whether to collect, show
or write it. Jobs that build a clean table write it to ``output_dir``, or to a fresh
folder under the session's checkpoint folder, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.plans import (
    action_merge, attribution, cleaning, discovery, export_merge, merge, pipeline, product_matching, profiling, purchases,
    reports, stored_model, visitor_repair, visits)
from clickmart.session import work_dir
from clickmart.sources import exports
from clickmart.sources.tables import raw_tables, table_path, write_table
from clickmart.streaming import channel_revenue, merge_stream


def _store(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a table and read it back; without ``output_dir``, to a fresh shared folder."""
    path = table_path(output_dir or work_dir(df.sparkSession, "clean"), name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- business reports

def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total purchase revenue per city of the buyer, the unknown city included."""
    t = raw_tables(spark, tables_dir)
    return reports.revenue_by_geo(t.all_sessions, t.analytics, "city")


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total purchase revenue per country of the buyer, the unknown country included."""
    t = raw_tables(spark, tables_dir)
    return reports.revenue_by_geo(t.all_sessions, t.analytics, "country")


def avg_quantity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity per purchase per city of the buyer, as a whole number."""
    t = raw_tables(spark, tables_dir)
    return reports.avg_quantity_by_geo(t.all_sessions, t.analytics, "city")


def avg_quantity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity per purchase per country of the buyer, as a whole number."""
    t = raw_tables(spark, tables_dir)
    return reports.avg_quantity_by_geo(t.all_sessions, t.analytics, "country")


def avg_session_quantity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity per session row per city; sessions without purchase count as zero."""
    t = raw_tables(spark, tables_dir)
    return reports.avg_session_quantity_by_geo(t.all_sessions, t.analytics, "city")


def avg_session_quantity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity per session row per country; sessions without purchase count as zero."""
    t = raw_tables(spark, tables_dir)
    return reports.avg_session_quantity_by_geo(t.all_sessions, t.analytics, "country")


def revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per local date, from both sources."""
    t = raw_tables(spark, tables_dir)
    return reports.revenue_by_date(t.all_sessions, t.analytics)


def revenue_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's share of all purchase revenue, in percent."""
    t = raw_tables(spark, tables_dir)
    return reports.revenue_share_by_geo(t.all_sessions, t.analytics, "city")


def revenue_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of all purchase revenue, in percent."""
    t = raw_tables(spark, tables_dir)
    return reports.revenue_share_by_geo(t.all_sessions, t.analytics, "country")


def categories_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every purchase by the buyer's city, sorted."""
    t = raw_tables(spark, tables_dir)
    return reports.categories_by_geo(t.all_sessions, t.products, "city")


def categories_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every purchase by the buyer's country, sorted."""
    t = raw_tables(spark, tables_dir)
    return reports.categories_by_geo(t.all_sessions, t.products, "country")


def product_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of each catalogue product per known city."""
    t = raw_tables(spark, tables_dir)
    return reports.product_counts_by_geo(t.all_sessions, t.products, "city")


def top_product_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most often bought catalogue product per known country, ties kept."""
    t = raw_tables(spark, tables_dir)
    return reports.top_product_by_geo(t.all_sessions, t.products, "country")


def geo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: visitors, purchases, revenue and revenue share."""
    t = raw_tables(spark, tables_dir)
    return reports.geo_summary(t.all_sessions, t.analytics)


def backorder_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backordered products' restocking lead time against the catalogue mean."""
    return reports.backorder_lead_time(raw_tables(spark, tables_dir).products)


def buyer_pageview_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of buyers against all visitors."""
    t = raw_tables(spark, tables_dir)
    return reports.buyer_pageview_lift(t.all_sessions, t.analytics)


def channel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of each referrer channel's actions that are purchases."""
    return reports.channel_conversion(raw_tables(spark, tables_dir).all_sessions)


def unique_visitors_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per referrer channel."""
    return reports.unique_visitors_by_channel(raw_tables(spark, tables_dir).all_sessions)


def approx_unique_visitors_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per channel over the full analytics volume."""
    return reports.approx_unique_visitors_by_channel(raw_tables(spark, tables_dir).analytics)


def products_viewed_by_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products each visitor viewed, with distinct hit counts."""
    return reports.products_viewed_by_visitor(raw_tables(spark, tables_dir).all_sessions)


def visitor_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of visitors who bought at least once."""
    t = raw_tables(spark, tables_dir)
    return reports.visitor_purchase_rate(t.all_sessions, t.analytics)


def estimate_tax_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares factor between analytics revenue and quantity times price."""
    return reports.estimate_tax_factor(raw_tables(spark, tables_dir).analytics)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue product: views, purchases, units, revenue, category, backorder flag."""
    t = raw_tables(spark, tables_dir)
    return reports.product_performance(t.products, t.all_sessions)


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-table purchases, revenue and revenue share per referrer channel."""
    return reports.revenue_by_channel(raw_tables(spark, tables_dir).all_sessions)


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units and product revenue per leaf category of catalogue SKUs."""
    t = raw_tables(spark, tables_dir)
    return reports.category_revenue(t.all_sessions, t.products)


def repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: buyers, buyers on two or more visits, and their share."""
    t = raw_tables(spark, tables_dir)
    return reports.repeat_buyer_share(t.all_sessions, t.analytics)


def channel_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, hits and purchases per (country of the visitor, referrer channel)."""
    return reports.channel_by_country(raw_tables(spark, tables_dir).all_sessions)


def backorder_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backordered catalogue products with units bought and shortfall, most-bought first."""
    t = raw_tables(spark, tables_dir)
    return reports.backorder_exposure(t.products, t.all_sessions)


# ---------------------------------------------------------------- profiling and checks

def normalize_visitor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged visitor ids flagged, with their plain-digit reading."""
    return profiling.normalize_visitor_ids(raw_tables(spark, tables_dir).all_sessions)


def source_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, visitor, visit and SKU counts and date span of both visit sources."""
    t = raw_tables(spark, tables_dir)
    return profiling.source_profile_counts(t.all_sessions, t.analytics)


def visits_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visits and rows per analytics visitor."""
    return profiling.visits_per_visitor(raw_tables(spark, tables_dir).analytics)


def profile_candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column sets could key the hit table."""
    return profiling.profile_candidate_keys(raw_tables(spark, tables_dir).all_sessions)


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and placeholder counts per column of both visit sources."""
    t = raw_tables(spark, tables_dir)
    return profiling.profile_nulls(t.all_sessions, t.analytics)


def profile_redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a column repeats another, exactly or within a tolerance."""
    t = raw_tables(spark, tables_dir)
    return profiling.profile_redundant_columns(t.all_sessions, t.analytics)


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit whose (visit, SKU, time) key repeats."""
    return profiling.find_duplicate_keys(raw_tables(spark, tables_dir).all_sessions)


def visits_with_several_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit ids carrying more than one visitor id."""
    return profiling.visits_with_several_visitors(raw_tables(spark, tables_dir).all_sessions)


def visitor_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and visits shared by the two sources."""
    t = raw_tables(spark, tables_dir)
    return profiling.visitor_overlap(t.all_sessions, t.analytics)


def column_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often shared columns disagree on visits present in both sources."""
    t = raw_tables(spark, tables_dir)
    return profiling.column_disagreement(t.all_sessions, t.analytics)


def sales_row_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sales report's product details agree with the catalogue."""
    t = raw_tables(spark, tables_dir)
    return profiling.sales_row_agreement(t.sales_report, t.products)


def orphan_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs seen in hits that the catalogue lacks."""
    t = raw_tables(spark, tables_dir)
    return profiling.orphan_skus(t.all_sessions, t.products)


def match_orphans_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan SKUs matched to catalogue names with the brand word removed."""
    t = raw_tables(spark, tables_dir)
    return profiling.match_orphans_by_name(t.all_sessions, t.products)


def check_raw_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and reference violations of the raw catalogue and sales tables."""
    t = raw_tables(spark, tables_dir)
    return profiling.check_raw_keys(t.products, t.sales_by_sku, t.sales_report, t.all_sessions)


def id_prefix_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-id prefixes shared by the two sources once dots are removed."""
    t = raw_tables(spark, tables_dir)
    return profiling.id_prefix_overlap(t.all_sessions, t.analytics)


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes and out-of-range counts of numeric columns."""
    t = raw_tables(spark, tables_dir)
    return profiling.check_ranges(t.all_sessions, t.analytics)


def compare_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of like-named columns of both sources side by side."""
    t = raw_tables(spark, tables_dir)
    return profiling.compare_ranges(t.all_sessions, t.analytics)


def check_date_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose date differs between the two sources."""
    t = raw_tables(spark, tables_dir)
    return profiling.check_date_drift(t.all_sessions, t.analytics)


def check_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How joining the catalogue to hit category paths multiplies rows."""
    t = raw_tables(spark, tables_dir)
    return profiling.check_join_fanout(t.products, t.all_sessions)


def audit_category_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue SKU's category paths beside the chosen one."""
    t = raw_tables(spark, tables_dir)
    return profiling.audit_category_choice(t.products, t.all_sessions)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiling and reconciliation findings in one long table."""
    t = raw_tables(spark, tables_dir)
    return profiling.data_quality_report(t.all_sessions, t.analytics, t.products,
                                         t.sales_by_sku, t.sales_report)


def discover_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minimal key of up to four columns of the five raw tables."""
    t = raw_tables(spark, tables_dir)
    return discovery.discover_keys({name: getattr(t, name) for name in (
        "all_sessions", "analytics", "products", "sales_by_sku", "sales_report")})


def discover_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How nearly each column of the visit sources fixes each other one."""
    t = raw_tables(spark, tables_dir)
    return discovery.column_dependencies(t.all_sessions, "all_sessions").unionByName(
        discovery.column_dependencies(t.analytics, "analytics"))


def recover_misspelt_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products whose names are close to those of SKUs the catalogue lacks."""
    t = raw_tables(spark, tables_dir)
    return product_matching.recover_misspelt_orphans(t.all_sessions, t.old_price_list, t.products)


def repair_visitor_ids(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Damaged visitor ids with the intact id that they stand for, where it is certain.

    The hit table with the recovered ids is written to ``output_dir``.
    """
    t = raw_tables(spark, tables_dir)
    repairs = _store(visitor_repair.repair_visitor_ids(t.all_sessions, t.analytics), None, "visitor_repairs")
    _store(visitor_repair.with_repaired_ids(t.all_sessions, repairs), output_dir, "all_sessions")
    return repairs


# ---------------------------------------------------------------- loading and cleaning

def load_session_exports(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Typed hit rows parsed from the raw export lines; bad lines are quarantined.

    The good rows are written as the raw hit table and the bad lines, with file,
    line number and reason, as ``export_quarantine`` beside it.
    ``strict`` fails on the first bad line instead.
    """
    lines = raw_tables(spark, tables_dir).session_export_lines
    if strict:
        return _store(exports.parse_export_lines_strict(lines), output_dir, "all_sessions")
    parsed = exports.parse_export_lines(lines)
    output_dir = output_dir or work_dir(spark, "session-exports")
    write_table(parsed.quarantine, table_path(output_dir, "export_quarantine"))
    return _store(parsed.rows, output_dir, "all_sessions")


def build_sales(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The clean sales table."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_sales(t.sales_by_sku, t.sales_report), output_dir, "sales")


def build_products(spark: SparkSession, tables_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """The clean products table."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_products(t.products, t.all_sessions), output_dir, "products")


def build_transactions(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """The clean transactions table (before the analytics merge)."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_transactions(t.all_sessions), output_dir, "transactions")


def build_sessions(spark: SparkSession, tables_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """The clean sessions table (before the analytics merge)."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_sessions(t.all_sessions), output_dir, "sessions")


def build_actions(spark: SparkSession, tables_dir: str,
                  output_dir: str | None = None) -> DataFrame:
    """The clean actions table."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_actions(t.all_sessions), output_dir, "actions")


def build_visitors(spark: SparkSession, tables_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """The clean visitors table."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.build_visitors(t.all_sessions), output_dir, "visitors")


def prune_analytics(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """Distinct analytics rows of known visitors with typed numbers."""
    t = raw_tables(spark, tables_dir)
    return _store(cleaning.prune_analytics(t.analytics, t.all_sessions), output_dir,
                  "analytics_pruned")


def analytics_new_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of known visitors that analytics holds and the hit table lacks."""
    t = raw_tables(spark, tables_dir)
    return merge.analytics_new_visits(t.analytics, t.all_sessions)


def analytics_new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of new analytics visits, ready to append to transactions."""
    t = raw_tables(spark, tables_dir)
    return merge.analytics_new_transactions(t.analytics, t.all_sessions)


def merge_analytics(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Merge analytics into the stored clean transactions and sessions.

    Returns the session rows that this run appended, keyed after the current maximum.
    ``clean_dir`` holds the stored model; tables that it lacks are built from the hits first.
    Without it, a fresh folder under the session's checkpoint folder is used.
    """
    t = raw_tables(spark, tables_dir)
    clean_dir = clean_dir or work_dir(spark, "clean-model")
    pipeline.store_hit_tables(clean_dir, t.all_sessions, ("transactions", "sessions"))
    batch = stored_model.merge_deliveries(spark, clean_dir, t.all_sessions, analytics=t.analytics)
    return stored_model.StoredModel(spark, clean_dir).merged("session", batch or 0).select(
        "sessionid", "visitid", "fullvisitorid", "transactionid", "date", "timeonsite")


def merge_analytics_actions(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Add the new visits of analytics to the stored clean actions, with the sessions they need.

    Returns the actions that this run appended. ``clean_dir`` is as in ``merge_analytics``.
    """
    t = raw_tables(spark, tables_dir)
    clean_dir = clean_dir or work_dir(spark, "clean-model")
    pipeline.store_hit_tables(clean_dir, t.all_sessions)
    return action_merge.merge_actions(spark, clean_dir, t.all_sessions, t.analytics)


def _normalized(spark: SparkSession, tables_dir: str, clean_dir: str | None) -> stored_model.StoredModel:
    """The merged clean model of ``clean_dir``; what it lacks is built from the raw tables."""
    t = raw_tables(spark, tables_dir)
    return pipeline.normalize(clean_dir or work_dir(spark, "clean-model"), t.all_sessions, t.analytics, t.products,
                              t.sales_by_sku, t.sales_report)


def validate_clean_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key violations of the merged clean model built from the raw tables."""
    return pipeline.validate_clean_model(_normalized(spark, tables_dir, None).tables().tables())


def validate_stored_model(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Key violations of a clean model already stored by ``normalize_all``."""
    return pipeline.validate_clean_model(stored_model.StoredModel(spark, clean_dir).tables().tables())


def normalize_all(spark: SparkSession, tables_dir: str,
                  output_dir: str | None = None) -> DataFrame:
    """The whole flow; returns rows and key violations per clean table.

    The six tables are stored in ``output_dir``, or in a fresh shared folder, and read with
    ``stored_model.StoredModel``. After a stop, running it again completes the same folder.
    """
    return pipeline.model_summary(_normalized(spark, tables_dir, output_dir).tables())


def merge_session_exports(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Bring newly arrived hit exports into the stored clean model.

    Returns the visitors that this run touched. ``clean_dir`` holds the tables that
    ``normalize_all`` stored; tables it lacks are built first.
    """
    t = raw_tables(spark, tables_dir)
    model_dir = clean_dir or _normalized(spark, tables_dir, None).clean_dir
    return export_merge.merge_exports(spark, model_dir, t.session_export_lines, t.all_sessions)


def refresh_clean_model(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Take new hit exports into the stored clean model and list how its purchases changed.

    Analytics purchases of newly known visitors join, and those on visits that the new hits
    cover leave. ``clean_dir`` is as in ``merge_session_exports``.
    """
    t = raw_tables(spark, tables_dir)
    model_dir = clean_dir or _normalized(spark, tables_dir, None).clean_dir
    return export_merge.refresh(spark, model_dir, t.session_export_lines, t.all_sessions)


def build_purchase_facts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         clean_dir: str | None = None) -> DataFrame:
    """One row per purchase with date, channel, location and product, for reports to read.

    It is joined from the clean tables stored in ``clean_dir`` by ``normalize_all``; without
    that folder they are built first.
    """
    clean = stored_model.StoredModel(spark, clean_dir) if clean_dir else _normalized(spark, tables_dir, None)
    return _store(purchases.build_purchase_facts(clean.tables()), output_dir, "purchase_facts")


def publish_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    clean_dir: str | None = None) -> DataFrame:
    """The location, channel and visitor reports as one stored table of figures.

    They read the clean tables of ``clean_dir``; without that folder they are built first.
    """
    clean = stored_model.StoredModel(spark, clean_dir) if clean_dir else _normalized(spark, tables_dir, None)
    return _store(purchases.publish_reports(clean.tables()), output_dir, "report_figures")


def combine_visit_sources(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One central table of all visits of both sources, contradictions reconciled."""
    t = raw_tables(spark, tables_dir)
    return _store(visits.combine_visit_sources(t.all_sessions, t.analytics), output_dir, "visits")


# ---------------------------------------------------------------- visitor behaviour

def buyer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each buyer came to their first purchase: channels, visits and days."""
    t = raw_tables(spark, tables_dir)
    return visits.buyer_journeys(t.all_sessions, t.analytics)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new visitors who are active in later months."""
    t = raw_tables(spark, tables_dir)
    return visits.visitor_retention(t.all_sessions, t.analytics)


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs that the same visitors view, with lift over chance, for cross-selling."""
    return visits.products_viewed_together(raw_tables(spark, tables_dir).all_sessions)


def page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long visitors stay on each section of the site, and how often they leave from it."""
    return visits.page_dwell_time(raw_tables(spark, tables_dir).all_sessions)


def fill_missing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with missing totals estimated from their product revenue."""
    return purchases.fill_missing_revenue(raw_tables(spark, tables_dir).all_sessions)


def link_analytics_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics purchases, which carry no SKU, linked to products by unit price."""
    t = raw_tables(spark, tables_dir)
    return purchases.link_analytics_products(t.analytics, t.all_sessions)


def allocate_analytics_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each product is for a purchase, by its price and what visitors looked at."""
    t = raw_tables(spark, tables_dir)
    return product_matching.allocate_analytics_purchases(t.analytics, t.all_sessions)


def attribute_revenue_to_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per channel, shared among all visits that led to each purchase."""
    t = raw_tables(spark, tables_dir)
    return attribution.attribute_revenue_to_channels(t.all_sessions, t.analytics)


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in the cart, and the value lost."""
    return attribution.cart_abandonment(raw_tables(spark, tables_dir).all_sessions)


def explain_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a city's revenue comes from many buyers or from a few large ones."""
    t = raw_tables(spark, tables_dir)
    return attribution.explain_city_revenue(t.all_sessions, t.analytics)


# ---------------------------------------------------------------- streams

# Files one micro-batch takes at most, so a backlog is merged in bounded steps.
FILES_PER_BATCH = 256


def stream_merge_analytics(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           clean_dir: str | None = None) -> DataFrame:
    """Merge the analytics table, read as a stream, into the stored clean model.

    The stream runs until everything that has arrived is merged, then stops;
    rerunning with the same ``state_dir`` resumes from its checkpoint. The result is every
    transaction that analytics brought. ``clean_dir`` is as in ``merge_analytics``, by default
    a folder under ``state_dir``.
    """
    state = state_dir or work_dir(spark, "stream-merge-analytics")
    clean_dir = clean_dir or f"{state}/model"
    t = raw_tables(spark, tables_dir)
    pipeline.store_hit_tables(clean_dir, t.all_sessions, ("transactions", "sessions"))
    source = merge_stream.read_analytics_stream(spark, table_path(tables_dir, "analytics"),
                                                files_per_batch=FILES_PER_BATCH)
    merge_stream.start_merge_stream(source, t.all_sessions, clean_dir, f"{state}/checkpoint").awaitTermination()
    return merge_stream.appended_transactions(spark, clean_dir)


def stream_channel_daily_revenue(spark: SparkSession, tables_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """Per-day, per-channel distinct rows, purchase rows and revenue over the analytics stream."""
    state = state_dir or work_dir(spark, "stream-channel-daily-revenue")
    source = merge_stream.read_analytics_stream(spark, table_path(tables_dir, "analytics"),
                                                files_per_batch=FILES_PER_BATCH)
    query = channel_revenue.start_channel_revenue_stream(
        source, result_dir=f"{state}/totals", checkpoint_location=f"{state}/checkpoint")
    query.awaitTermination()
    return channel_revenue.current_totals(spark, f"{state}/totals")
