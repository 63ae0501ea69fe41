"""Build the clean model from the raw exports.

Six clean tables come out: ``visitors``, ``sessions``, ``actions``,
``transactions``, ``products`` and ``sales``. Each builder is a pure
DataFrame-to-DataFrame function; ``plans.pipeline`` runs them in order and stores
the results, with the keyed hit table that they share.

Surrogate keys come from ``operators.keys.number_rows``: dense, unique, and
stable across reruns because they depend only on row content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.money import integer_text, micros_to_currency
from clickmart.operators.keys import number_rows
from clickmart.operators.relational import null_safe_join_condition
from clickmart.plans import model
from clickmart.sources.schemas import CLEAN_SCHEMAS, SALES
from clickmart.sources.tables import stage


def build_sales(sales_by_sku: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Units ordered per SKU, with sentiment where the report agrees on the total.

    A report row matches on both SKU and ``total_ordered``; otherwise the
    sentiment columns are NULL. The report is reduced to one row per matching
    pair first, so the join never multiplies sales rows.
    """
    report = (sales_report.groupBy("productsku", "total_ordered").agg(
        F.min("sentimentscore").alias("sentimentscore"),
        F.min("sentimentmagnitude").alias("sentimentmagnitude")))
    merged = sales_by_sku.join(report, ["productsku", "total_ordered"], "left")
    return merged.select(F.col("productsku").alias("sku"), "total_ordered",
                         "sentimentscore", "sentimentmagnitude").select(
        *[F.col(f.name).cast(f.dataType) for f in SALES.fields])


def build_products(products: DataFrame, all_sessions: DataFrame,
                   overrides: DataFrame | None = None) -> DataFrame:
    """The catalogue with one leaf category per SKU, taken from the hits.

    Catalogue SKUs no hit shows keep a NULL category; hit SKUs missing from
    the catalogue add no row. ``overrides`` (sku, productcategory) records
    categories decided by hand; where it has a SKU, its category wins.
    """
    categories = model.sku_categories(all_sessions)
    joined = products.join(categories, products["sku"] == categories["productsku"], "left")
    out = joined.select("sku", "name", "productcategory", "orderedquantity", "stocklevel",
                        "restockingleadtime")
    if overrides is None:
        return out
    fixed = overrides.select("sku", F.col("productcategory").alias("__fixed"),
                             F.lit(True).alias("__has_fix")).dropDuplicates(["sku"])
    return (out.join(fixed, "sku", "left")
               .withColumn("productcategory",
                           F.when(F.col("__has_fix"), F.col("__fixed"))
                            .otherwise(F.col("productcategory")))
               .drop("__fixed", "__has_fix"))


def build_visitors(all_sessions: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """One row per visitor id: resolved location and total page views.

    ``overrides`` (fullvisitorid, country, city) records locations decided by
    hand; where it has a visitor, its country and city win.
    """
    visitors = model.visitor_profiles(all_sessions)
    if overrides is None:
        return visitors
    fixed = overrides.select("fullvisitorid", F.col("country").alias("__country"),
                             F.col("city").alias("__city"),
                             F.lit(True).alias("__has_fix")).dropDuplicates(["fullvisitorid"])
    joined = visitors.join(fixed, "fullvisitorid", "left")
    return joined.select(
        "fullvisitorid",
        F.when(F.col("__has_fix"), F.col("__country")).otherwise(F.col("country")).alias("country"),
        F.when(F.col("__has_fix"), F.col("__city")).otherwise(F.col("city")).alias("city"),
        "totalviews")


def keyed_hits(all_sessions: DataFrame) -> DataFrame:
    """Distinct hits, each with a new ``actionid`` and, if a purchase, a new ``transactionid``.

    The raw transaction id is kept as ``oldtransactionid``. Numbering makes
    two passes (bucket counts, then numbers), so the distinct hits are stored
    once first instead of being recomputed by each pass. Both numberings
    share one shuffle and one sort. Transactions, sessions and actions all
    read their ids from this table, so each purchase hit keeps exactly one
    transaction id everywhere.
    """
    hits = stage(model.distinct_hits(
        all_sessions.withColumnRenamed("transactionid", "oldtransactionid")), "hits")
    return number_rows(hits, {"actionid": None, "transactionid": model.is_purchase()},
                       order_by=list(hits.columns))


def transactions_from_hits(hits: DataFrame) -> DataFrame:
    """Purchase hits as clean transactions: new ids, money in currency units."""
    return hits.where(F.col("transactionid").isNotNull()).select(
        "transactionid",
        "oldtransactionid",
        "visitid", "fullvisitorid",
        F.col("productsku").alias("sku"),
        micros_to_currency("totaltransactionrevenue").alias("totaltransactionrevenue"),
        "currencycode", "transactions", "productquantity",
        micros_to_currency("productrevenue").alias("productrevenue"),
        micros_to_currency("productprice").alias("productprice"),
    )


def sessions_from_hits(hits: DataFrame) -> DataFrame:
    """Distinct visit-level tuples (with the hit's transaction) and their session ids."""
    tuples = hits.select(*model.SESSION_COLUMNS, "transactionid").distinct()
    numbered = number_rows(tuples, "sessionid")
    return numbered.select(*[f.name for f in CLEAN_SCHEMAS["sessions"].fields])


def actions_from_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """One action per distinct hit, linked to the session row built from that hit.

    The link is a NULL-safe equi-join on the full session tuple, which Spark
    plans as an ordinary hash-partitioned join.
    """
    session_cols = [*model.SESSION_COLUMNS, "transactionid"]
    s = sessions.select("sessionid", *[F.col(c).alias(f"s_{c}") for c in session_cols])
    cond = null_safe_join_condition(hits, s, [(c, f"s_{c}") for c in session_cols])
    linked = hits.join(s, cond)
    return linked.select(*[f.name for f in CLEAN_SCHEMAS["actions"].fields])


def build_transactions(all_sessions: DataFrame) -> DataFrame:
    """The clean transactions table from the hits.

    Only purchases are numbered. They keep the order they have among all hits, so their ids
    are those that ``keyed_hits`` gives.
    """
    hits = model.distinct_hits(all_sessions.withColumnRenamed("transactionid", "oldtransactionid"))
    purchases = stage(hits.where(model.is_purchase()), "purchases")
    return transactions_from_hits(number_rows(purchases, "transactionid", order_by=list(hits.columns)))


def build_sessions(all_sessions: DataFrame) -> DataFrame:
    """The clean sessions table from the hits.

    Numbering the sessions makes two passes over the keyed hits, so those are
    stored first.
    """
    return sessions_from_hits(stage(keyed_hits(all_sessions), "keyed-hits"))


def build_actions(all_sessions: DataFrame) -> DataFrame:
    """The clean actions table from the hits, each action linked to its session."""
    hits = stage(keyed_hits(all_sessions), "keyed-hits")
    return actions_from_hits(hits, sessions_from_hits(hits))


def prune_analytics(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Distinct analytics rows of known visitors, unused columns dropped, numbers typed.

    ``visitstarttime`` goes first, then rows are made distinct, then four more
    columns go, so rows that differed only there stay repeated. Dealing rows out
    by all their columns before that leaves the visitor join free to split a
    crawler's rows over several tasks.
    """
    known = analytics.join(all_sessions.select("fullvisitorid"), "fullvisitorid", "left_semi")
    known = known.drop("visitstarttime")
    distinct = known.repartition(*known.columns).distinct()
    return distinct.select(
        "visitid", "date", "fullvisitorid", "channelgrouping",
        integer_text("units_sold").alias("units_sold"),
        "pageviews",
        integer_text("timeonsite").alias("timeonsite"),
        micros_to_currency("revenue").alias("revenue"),
        micros_to_currency("unit_price").alias("unit_price"),
    )


@dataclass
class CleanModel:
    """The six clean tables."""

    visitors: DataFrame
    sessions: DataFrame
    actions: DataFrame
    transactions: DataFrame
    products: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"visitors": self.visitors, "sessions": self.sessions, "actions": self.actions,
                "transactions": self.transactions, "products": self.products,
                "sales": self.sales}


# Reference SQL (DuckDB dialect) for the builders whose output is fully determined.

BUILD_SALES_SQL = """SELECT s.productsku AS sku, s.total_ordered, r.sentimentscore, r.sentimentmagnitude
FROM sales_by_sku s LEFT JOIN sales_report r
  ON r.productsku = s.productsku AND r.total_ordered = s.total_ordered"""

BUILD_PRODUCTS_SQL = f"""WITH {model.SKU_CATEGORY_CTE_SQL.strip()}
SELECT p.sku, p.name, c.productcategory, p.orderedquantity, p.stocklevel, p.restockingleadtime
FROM products p LEFT JOIN sku_category c ON c.productsku = p.sku"""

BUILD_VISITORS_SQL = """SELECT fullvisitorid,
       CASE WHEN count(DISTINCT c) = 1 THEN max(c) END AS country,
       CASE WHEN count(DISTINCT ct) = 1 AND count(DISTINCT c) <= 1 THEN max(ct) END AS city,
       CAST(sum(DISTINCT pageviews) AS BIGINT) AS totalviews
FROM (SELECT fullvisitorid, pageviews,
             CASE WHEN country <> '(not set)' THEN country END AS c,
             CASE WHEN city NOT IN ('not available in demo dataset', '(not set)') THEN city END AS ct
      FROM all_sessions WHERE fullvisitorid IS NOT NULL)
GROUP BY fullvisitorid"""

PRUNE_ANALYTICS_SQL = f"""SELECT visitid, date, fullvisitorid, channelgrouping,
       TRY_CAST(units_sold AS INTEGER) AS units_sold, pageviews,
       TRY_CAST(timeonsite AS INTEGER) AS timeonsite,
       {model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')} AS revenue,
       {model.sql_money('unit_price')} AS unit_price
FROM (SELECT DISTINCT visitnumber, visitid, date, fullvisitorid, userid, channelgrouping,
             socialengagementtype, units_sold, pageviews, timeonsite, bounces, revenue, unit_price
      FROM analytics WHERE fullvisitorid IN (SELECT fullvisitorid FROM all_sessions))"""
