"""Shared derivations over the raw tables that every report and build job uses.

* A **hit** is a distinct ``all_sessions`` row; exact repeats count once.
* A **purchase** is a hit with either revenue column set, or a distinct
  purchase tuple of ``analytics`` on a visit the hit table lacks, by a visitor
  it knows.
* A **visitor's location** is their only country and city once placeholders
  are ignored; conflicting values give NULL.
* A **SKU's category** is the leaf of its longest category path.

Everything is a lazy DataFrame. Per-visitor and per-SKU values come from
algebraic aggregates (min, max, counts) that Spark combines map-side, so a
visitor or SKU holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.money import integer_text, micros_to_currency
from clickmart.functions.text import (
    CITY_PLACEHOLDERS,
    COUNTRY_PLACEHOLDERS,
    leaf_category,
    null_if_placeholder,
)

VISIT = ["visitid", "fullvisitorid"]
# Columns that identify a purchase tuple of analytics.
ANALYTICS_PURCHASE_TUPLE = ["visitid", "fullvisitorid", "revenue", "units_sold", "unit_price"]
# Visit-level columns of a hit: together with its transaction they form a session row.
SESSION_COLUMNS = ["visitid", "fullvisitorid", "date", "timeonsite", "sessionqualitydim"]


def is_purchase() -> Column:
    """A hit is a purchase when either revenue column is set."""
    return F.col("totaltransactionrevenue").isNotNull() | F.col("productrevenue").isNotNull()


def is_analytics_purchase() -> Column:
    """An analytics row records a purchase when revenue or units sold is set."""
    return F.col("revenue").isNotNull() | F.col("units_sold").isNotNull()


def distinct_hits(all_sessions: DataFrame) -> DataFrame:
    """Hits: distinct rows of the hit table."""
    return all_sessions.distinct()


def known_visitors(all_sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL visitor ids of the hit table."""
    return all_sessions.select("fullvisitorid").where("fullvisitorid IS NOT NULL").distinct()


def known_visits(all_sessions: DataFrame) -> DataFrame:
    """Distinct (visitid, fullvisitorid) pairs of the hit table, both parts set."""
    return (all_sessions.select(*VISIT)
            .where("visitid IS NOT NULL AND fullvisitorid IS NOT NULL").distinct())


def new_visit_rows(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Analytics rows of known visitors on visits the hit table lacks.

    The visitor ids are joined as they are: with an aggregate under the join,
    adaptive execution could not split a crawler's rows. A pair with a NULL
    part never matches a hit-table visit; such rows are dropped.
    """
    return rows_of_new_visits(analytics, all_sessions.select("fullvisitorid"), known_visits(all_sessions))


def rows_of_new_visits(analytics: DataFrame, visitors: DataFrame, visits: DataFrame) -> DataFrame:
    """``new_visit_rows`` against given known visitors and visits (for reuse across batches).

    A task keeps what is known in a hash table and lets the rows of analytics pass. To sort them,
    it would have to hold all rows of a crawler.
    """
    return (analytics.where("visitid IS NOT NULL AND fullvisitorid IS NOT NULL")
            .join(visitors.hint("shuffle_hash"), "fullvisitorid", "left_semi")
            .join(visits.hint("shuffle_hash"), VISIT, "left_anti"))


def purchase_tuples(analytics: DataFrame) -> DataFrame:
    """Distinct (visitid, fullvisitorid, revenue, units_sold, unit_price) purchase tuples.

    Made distinct before any join on visitor, so re-sent rows and a crawler's
    repeated rows collapse map-side before a shuffle.
    """
    return (analytics.where(is_analytics_purchase())
            .select(*ANALYTICS_PURCHASE_TUPLE).distinct())


def new_visit_purchase_tuples(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Distinct purchase tuples of new visits by known visitors."""
    return new_visit_rows(purchase_tuples(analytics), all_sessions)


def analytics_purchase_amounts(tuples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Quantity, price and revenue of analytics purchase tuples, in currency.

    Revenue is the recorded revenue, else quantity times price (no tax);
    amounts are rounded to cents before any arithmetic. Columns in ``keep``
    pass through.
    """
    quantity = integer_text("units_sold")
    price = micros_to_currency("unit_price")
    revenue = F.coalesce(micros_to_currency("revenue"), (quantity * price).cast("decimal(18,2)"))
    return tuples.select(
        *keep, "visitid", "fullvisitorid",
        revenue.alias("totaltransactionrevenue"),
        quantity.alias("productquantity"),
        price.alias("productprice"),
    )


def hit_purchases(hits: DataFrame) -> DataFrame:
    """Purchases recorded in the hit table (input: distinct hits)."""
    return hits.where(is_purchase())


def all_purchases(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Every purchase from both sources: (fullvisitorid, visitid, revenue, quantity).

    Revenue is in currency, rounded to cents; quantity may be NULL.
    """
    from_hits = hit_purchases(distinct_hits(all_sessions)).select(
        "fullvisitorid", "visitid",
        micros_to_currency("totaltransactionrevenue").alias("revenue"),
        F.col("productquantity").alias("quantity"))
    from_analytics = analytics_purchase_amounts(
        new_visit_purchase_tuples(analytics, all_sessions)).select(
        "fullvisitorid", "visitid",
        F.col("totaltransactionrevenue").alias("revenue"),
        F.col("productquantity").alias("quantity"))
    return from_hits.unionByName(from_analytics)


def purchases_by_visitor(purchases: DataFrame) -> DataFrame:
    """Per-visitor purchase totals, the map-side-combinable form every geographic
    report starts from: purchases, revenue sum, quantity sum and count."""
    return purchases.groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("quantity").alias("quantity_count"),
    )


def _location_aggregates() -> list[Column]:
    country = null_if_placeholder("country", COUNTRY_PLACEHOLDERS)
    city = null_if_placeholder("city", CITY_PLACEHOLDERS)
    return [F.min(country).alias("country_lo"), F.max(country).alias("country_hi"),
            F.min(city).alias("city_lo"), F.max(city).alias("city_hi")]


def _resolved_location() -> list[Column]:
    several_countries = F.coalesce(F.col("country_lo") != F.col("country_hi"), F.lit(False))
    return [
        F.when(F.col("country_lo") == F.col("country_hi"), F.col("country_lo")).alias("country"),
        F.when((F.col("city_lo") == F.col("city_hi")) & ~several_countries,
               F.col("city_lo")).alias("city"),
    ]


def visitor_profiles(all_sessions: DataFrame) -> DataFrame:
    """One row per visitor: resolved country and city, and total page views.

    Country is the visitor's only non-placeholder country, else NULL. City is
    likewise their only non-placeholder city, and NULL whenever they show two
    countries. ``totalviews`` sums the distinct page-view values.
    """
    per_visitor = (all_sessions.where("fullvisitorid IS NOT NULL")
                   .groupBy("fullvisitorid")
                   .agg(*_location_aggregates(),
                        F.sum_distinct("pageviews").alias("totalviews")))
    return per_visitor.select("fullvisitorid", *_resolved_location(),
                              F.col("totalviews").cast("long").alias("totalviews"))


def visitor_locations(all_sessions: DataFrame) -> DataFrame:
    """(fullvisitorid, country, city) per visitor, resolved as in ``visitor_profiles``."""
    per_visitor = (all_sessions.where("fullvisitorid IS NOT NULL")
                   .groupBy("fullvisitorid").agg(*_location_aggregates()))
    return per_visitor.select("fullvisitorid", *_resolved_location())


def chosen_category_paths(all_sessions: DataFrame) -> DataFrame:
    """Per SKU, its longest category path (ties to the smallest by code point).

    ``min`` over (negative length, path) is algebraic, so no SKU's paths are
    ever collected and repeats need no distinct pass.
    """
    best = (all_sessions.where("productsku IS NOT NULL AND v2productcategory IS NOT NULL")
            .groupBy("productsku")
            .agg(F.min(F.struct((-F.length("v2productcategory")).alias("neg_chars"),
                                F.col("v2productcategory").alias("path"))).alias("best")))
    return best.select("productsku", F.col("best.path").alias("path"))


def sku_categories(all_sessions: DataFrame) -> DataFrame:
    """(productsku, productcategory): the leaf of each SKU's chosen path, or NULL."""
    return chosen_category_paths(all_sessions).select(
        "productsku", leaf_category("path").alias("productcategory"))


# Reference SQL (DuckDB dialect) for the derivations above, written as literal
# restatements of the definitions. Query modules build their reference SQL on
# these common table expressions; tests run them over the same tables.


def sql_money(micros: str) -> str:
    """SQL: micros to currency, rounded half away from zero to cents, exactly."""
    return f"CAST(CAST({micros} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,2))"


def sql_round_ratio(num: str, den: str, scale: int) -> str:
    """SQL: num / den of two integers rounded half away from zero; NULL if den is 0."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((abs({n}) * {2 * 10 ** scale} + abs({d})) // (2 * abs({d}))))"
    return (f"CASE WHEN {d} <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {unit} "
            f"AS DECIMAL(18,{scale})) END")


PURCHASE_SQL = "(totaltransactionrevenue IS NOT NULL OR productrevenue IS NOT NULL)"

# hits, visitor_geo, new_tuples and purchases as common table expressions.
PURCHASES_CTE_SQL = f"""
hits AS (SELECT DISTINCT * FROM all_sessions),
new_tuples AS (
  SELECT t.* FROM (
    SELECT DISTINCT visitid, fullvisitorid, revenue, units_sold, unit_price
    FROM analytics WHERE revenue IS NOT NULL OR units_sold IS NOT NULL) t
  WHERE t.visitid IS NOT NULL AND t.fullvisitorid IS NOT NULL
    AND t.fullvisitorid IN (SELECT fullvisitorid FROM all_sessions)
    AND NOT EXISTS (SELECT 1 FROM all_sessions s
                    WHERE s.visitid = t.visitid AND s.fullvisitorid = t.fullvisitorid)),
purchases AS (
  SELECT fullvisitorid, visitid, {sql_money('totaltransactionrevenue')} AS revenue,
         productquantity AS quantity
  FROM hits WHERE {PURCHASE_SQL}
  UNION ALL
  SELECT fullvisitorid, visitid,
         COALESCE({sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')},
                  CAST(TRY_CAST(units_sold AS INTEGER) * {sql_money('unit_price')} AS DECIMAL(18,2))),
         TRY_CAST(units_sold AS INTEGER)
  FROM new_tuples),
visitor_geo AS (
  SELECT fullvisitorid,
         CASE WHEN count(DISTINCT c) = 1 THEN max(c) END AS country,
         CASE WHEN count(DISTINCT ct) = 1 AND count(DISTINCT c) <= 1 THEN max(ct) END AS city
  FROM (SELECT fullvisitorid,
               CASE WHEN country <> '(not set)' THEN country END AS c,
               CASE WHEN city NOT IN ('not available in demo dataset', '(not set)') THEN city END AS ct
        FROM all_sessions WHERE fullvisitorid IS NOT NULL)
  GROUP BY fullvisitorid)"""

# sku_category: the leaf category of each SKU's longest path.
SKU_CATEGORY_CTE_SQL = """
sku_paths AS (
  SELECT productsku, v2productcategory AS path,
         row_number() OVER (PARTITION BY productsku
                            ORDER BY length(v2productcategory) DESC, v2productcategory) AS pick
  FROM (SELECT DISTINCT productsku, v2productcategory FROM all_sessions
        WHERE productsku IS NOT NULL AND v2productcategory IS NOT NULL)),
sku_category AS (
  SELECT productsku,
         CASE WHEN path IN ('(not set)', '${escCatTitle}') OR starts_with(path, 'Home/Shop by Brand/')
              THEN NULL ELSE regexp_extract(rtrim(path, '/'), '[^/]*$') END AS productcategory
  FROM sku_paths WHERE pick = 1)"""
