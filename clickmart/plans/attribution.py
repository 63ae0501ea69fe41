"""Where revenue comes from, and where it is lost: channels, cities and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.money import micros_to_currency, percent
from clickmart.plans import model
from clickmart.sources.schemas import MONEY
from clickmart.sources.tables import stage

# A visitor's visits are put in order within spans of this many seconds, so that one with
# endless visits is spread over tasks.
SPAN_SECONDS = 30 * 86_400


def attribute_revenue_to_channels(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per channel: purchases and revenue, shared equally among all visits up to the buying one.

    A purchase on a visitor's k-th visit gives 1/k to each of the first k. So a visit earns what
    it and the later ones give away, a running sum from the last visit backwards, and purchases
    never meet visits pair by pair.
    """
    rows = all_sessions.select(*model.VISIT, "channelgrouping").unionByName(analytics.select(*model.VISIT, "channelgrouping"))
    bought = stage(model.all_purchases(all_sessions, analytics).groupBy(*model.VISIT).agg(
        F.count(F.lit(1)).alias("bought"), F.sum("revenue").cast("double").alias("revenue")), "buying-visits")
    visits = (rows.where("visitid IS NOT NULL").join(bought.select("fullvisitorid"), "fullvisitorid", "left_semi")
              .groupBy(*model.VISIT).agg(F.min("channelgrouping").alias("channelgrouping"))
              .join(bought, model.VISIT, "left").withColumn("span", F.expr(f"visitid div {SPAN_SECONDS}")))
    visits = stage(visits, "visits-of-buyers")

    visitor, span = ["fullvisitorid"], ["fullvisitorid", "span"]
    before, after = (Window.partitionBy(*visitor).orderBy("span").rowsBetween(*ends)
                     for ends in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)))
    earlier = visits.groupBy(*span).agg(F.count(F.lit(1)).alias("n")).select(
        *span, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    number = F.col("earlier") + F.row_number().over(Window.partitionBy(*span).orderBy("visitid"))
    given = stage(visits.join(earlier, span).withColumn("number", number).select(
        *span, "visitid", "channelgrouping", "bought", (F.col("bought") / F.col("number")).alias("purchase_part"),
        (F.col("revenue") / F.col("number")).alias("revenue_part")), "shared-purchases")
    parts = ["purchase_part", "revenue_part"]
    later = given.groupBy(*span).agg(*[F.sum(c).alias(c) for c in parts]).select(
        *span, *[F.sum(c).over(after).alias(f"later_{c}") for c in parts])
    here = Window.partitionBy(*span).orderBy("visitid").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    either = lambda a, b: F.coalesce(a + b, a, b)
    earned = given.join(later, span).select("channelgrouping", "bought", *[
        either(F.sum(c).over(here), F.col(f"later_{c}")).alias(c) for c in parts])
    return earned.where("purchase_part IS NOT NULL").groupBy("channelgrouping").agg(
        F.sum("purchase_part").alias("purchases"), F.sum("revenue_part").alias("revenue"),
        F.coalesce(F.sum("bought"), F.lit(0)).cast("long").alias("closing_purchases"))


def cart_abandonment(all_sessions: DataFrame) -> DataFrame:
    """Per product: visits that put it in the cart, checked out and bought, and the value left behind.

    Checkout and purchase imply the cart. An abandoned visit counts one unit at the highest
    price it showed.
    """
    step = F.col("ecommerceaction_type")
    visits = all_sessions.where(step.isin("3", "5", "6")).groupBy("productsku", *model.VISIT).agg(
        F.max(step.isin("5", "6")).alias("checked_out"), F.max(step == "6").alias("bought"),
        micros_to_currency(F.max(F.when(step != "6", F.col("productprice")))).alias("price"))
    return visits.groupBy("productsku").agg(
        F.count(F.lit(1)).alias("carted"), F.count_if("checked_out").alias("checked_out"), F.count_if("bought").alias("bought"),
        F.count_if(~F.col("bought")).alias("abandoned"),
        F.coalesce(F.sum(F.when(~F.col("bought"), F.col("price"))), F.lit(0)).cast(MONEY).alias("abandoned_value"))


def explain_city_revenue(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per city: how many buyers its revenue comes from, and how much the largest bring.

    Buyers are counted by amount first. The running sum that finds the buyers for half of the
    revenue then has one row per different amount, however many buyers a city has.
    """
    per_buyer = model.all_purchases(all_sessions, analytics).groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"), F.max("revenue").alias("largest"))
    amounts = per_buyer.join(model.visitor_locations(all_sessions), "fullvisitorid").groupBy("city", "revenue").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"), F.max("largest").alias("largest"))
    by_city = Window.partitionBy("city")
    down = by_city.orderBy(F.desc("revenue"))
    cents = (F.col("revenue") * 100).cast("decimal(38,0)")
    amounts = (amounts.withColumn("brought", cents * F.col("buyers")).withColumn("total", F.sum("brought").over(by_city))
               .withColumn("above", F.coalesce(F.sum("brought").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("buyers_above", F.coalesce(F.sum("buyers").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    # Buyers of this amount that are still needed: the rest of half the total, divided and rounded up.
    missing = F.col("total") - 2 * F.col("above")
    needed = F.col("buyers_above") + F.call_function("div", missing + 2 * cents - 1, 2 * cents)
    crossing = (F.col("total") > 0) & (missing > 0) & (2 * (F.col("above") + F.col("brought")) >= F.col("total"))
    total = F.sum(F.col("revenue") * F.col("buyers"))
    return amounts.withColumn("needed", F.when(crossing, needed)).groupBy("city").agg(
        F.sum("buyers").alias("buyers"), F.sum("purchases").alias("purchases"), total.cast(MONEY).alias("totaltransactionrevenue"),
        F.max("largest").alias("largest_purchase"), F.max("revenue").alias("top"), F.max("needed").cast("long").alias("buyers_for_half")).select(
        "city", "buyers", "purchases", "totaltransactionrevenue", "largest_purchase",
        F.when(F.col("totaltransactionrevenue") > 0, percent(F.col("top"), F.col("totaltransactionrevenue"), 3)).alias("top_buyer_percent"),
        "buyers_for_half")


# Reference SQL (DuckDB dialect), written as literal restatements of the definitions.

ATTRIBUTE_REVENUE_TO_CHANNELS_SQL = f"""WITH {model.PURCHASES_CTE_SQL.strip()},
visits AS (SELECT visitid, fullvisitorid, min(channelgrouping) AS channelgrouping FROM (
    SELECT visitid, fullvisitorid, channelgrouping FROM all_sessions
    UNION ALL SELECT visitid, fullvisitorid, channelgrouping FROM analytics) GROUP BY visitid, fullvisitorid),
bought AS (SELECT row_number() OVER () AS id, * FROM purchases),
credited AS (SELECT v.channelgrouping, b.revenue, b.visitid = v.visitid AS closing, count(*) OVER (PARTITION BY b.id) AS k
  FROM bought b JOIN visits v ON v.fullvisitorid = b.fullvisitorid AND v.visitid <= b.visitid)
SELECT channelgrouping, sum(1.0 / k) AS purchases, sum(CAST(revenue AS DOUBLE) / k) AS revenue,
       count(*) FILTER (closing) AS closing_purchases
FROM credited GROUP BY channelgrouping"""

CART_ABANDONMENT_SQL = f"""WITH visits AS (
  SELECT productsku, bool_or(ecommerceaction_type IN ('5', '6')) AS checked_out, bool_or(ecommerceaction_type = '6') AS bought,
         {model.sql_money("max(productprice) FILTER (ecommerceaction_type IN ('3', '5'))")} AS price
  FROM all_sessions WHERE ecommerceaction_type IN ('3', '5', '6') GROUP BY productsku, visitid, fullvisitorid)
SELECT productsku, count(*) AS carted, count(*) FILTER (checked_out) AS checked_out, count(*) FILTER (bought) AS bought,
       count(*) - count(*) FILTER (bought) AS abandoned,
       CAST(COALESCE(sum(price) FILTER (NOT bought), 0) AS DECIMAL(18,2)) AS abandoned_value
FROM visits GROUP BY productsku"""

EXPLAIN_CITY_REVENUE_SQL = f"""WITH {model.PURCHASES_CTE_SQL.strip()},
buyers AS (SELECT city, fullvisitorid, count(*) AS purchases, sum(revenue) AS revenue, max(revenue) AS largest
  FROM purchases JOIN visitor_geo USING (fullvisitorid) GROUP BY city, fullvisitorid),
ranked AS (SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS reached, sum(revenue) OVER (PARTITION BY city) AS total
  FROM buyers WINDOW w AS (PARTITION BY city ORDER BY revenue DESC NULLS LAST, fullvisitorid ROWS UNBOUNDED PRECEDING))
SELECT city, count(*) AS buyers, CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(revenue) AS DECIMAL(18,2)) AS totaltransactionrevenue,
       CAST(max(largest) AS DECIMAL(18,2)) AS largest_purchase,
       CASE WHEN sum(revenue) > 0 THEN {model.sql_round_ratio('CAST(max(revenue) * 10000 AS DECIMAL(38,0))', 'CAST(sum(revenue) * 100 AS DECIMAL(38,0))', 3)}
       END AS top_buyer_percent,
       min(place) FILTER (total > 0 AND 2 * reached >= total) AS buyers_for_half
FROM ranked GROUP BY city"""
