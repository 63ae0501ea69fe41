"""Purchases in detail: one stored table that reports read, filled totals, and missing SKUs.

``build_purchase_facts`` joins the clean tables into one row per purchase. The reports below
it read only that table and return what the reports over the raw exports return.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.money import micros_to_currency, percent, round_ratio
from clickmart.operators.relational import top_per_group
from clickmart.plans import model, reports
from clickmart.plans.cleaning import CleanModel
from clickmart.sources.tables import stage


def build_purchase_facts(clean: CleanModel) -> DataFrame:
    """One row per clean transaction with its date, channel, buyer's location and product.

    The date is that of the transaction's earliest session row, the channel that of the
    action linked to it; purchases merged from analytics have no action and no SKU.
    Every join adds at most one row per transaction.
    """
    earliest = (clean.sessions.where("transactionid IS NOT NULL").groupBy("transactionid")
                .agg(F.min(F.struct(F.col("date").isNull().alias("undated"), "date", "sessionid")).alias("session"))
                .select("transactionid", "session.date", "session.sessionid"))
    channels = (clean.actions.join(earliest.select("sessionid"), "sessionid", "left_semi")
                .groupBy("sessionid").agg(F.min("channelgrouping").alias("channelgrouping")))
    return (clean.transactions.join(earliest, "transactionid", "left").join(channels, "sessionid", "left")
            .join(clean.visitors, "fullvisitorid", "left")
            .join(clean.products.select("sku", "name", "productcategory"), "sku", "left")
            .select("transactionid", "visitid", "fullvisitorid", "date", "channelgrouping", "country", "city", "sku",
                    "name", "productcategory", "productquantity", "totaltransactionrevenue"))


def _geo_totals(facts: DataFrame, geo: str) -> DataFrame:
    return facts.where("fullvisitorid IS NOT NULL").groupBy(geo).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("totaltransactionrevenue").alias("revenue"),
        F.sum("productquantity").alias("quantity_sum"), F.count("productquantity").alias("quantity_count"))


def revenue_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """Total purchase revenue per city or country of the buyer; NULL is a group."""
    return reports.revenue_of_totals(_geo_totals(facts, geo), geo)


def avg_quantity_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """Mean quantity per purchase, rounded half away from zero to a whole number."""
    return reports.avg_quantity_of_totals(_geo_totals(facts, geo), geo)


def revenue_share_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """Each location's share of all purchase revenue, percent with three decimals."""
    return reports.revenue_share_of_totals(_geo_totals(facts, geo), geo)


def avg_session_quantity_by_geo(clean: CleanModel, geo: str) -> DataFrame:
    """Mean quantity per purchase or session row without one, the latter counting as zero."""
    bought = clean.transactions.select("fullvisitorid", F.coalesce("productquantity", F.lit(0)).alias("quantity"))
    idle = clean.sessions.where("transactionid IS NULL").select("fullvisitorid", F.lit(0).alias("quantity"))
    terms = bought.unionByName(idle).groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("quantity").alias("quantity"))
    return terms.join(clean.visitors, "fullvisitorid").groupBy(geo).agg(
        round_ratio(F.sum("quantity"), F.sum("terms"), 2).alias("average"))


def channel_conversion(clean: CleanModel) -> DataFrame:
    """Percent of each channel's actions whose session row has a purchase; others are left out."""
    linked = clean.actions.join(clean.sessions.select("sessionid", "transactionid"), "sessionid", "left")
    per_channel = linked.groupBy("channelgrouping").agg(
        F.count(F.lit(1)).alias("actions"), F.count("transactionid").alias("converting"))
    rate = F.when(F.col("channelgrouping").isNotNull(), percent(F.col("converting"), F.col("actions"), 2))
    return per_channel.where("converting > 0").select("channelgrouping", rate.alias("percentconverted"))


def buyer_pageview_lift(clean: CleanModel) -> DataFrame:
    """Mean page views of buyers, once per purchase, and their lift over all visitors."""
    bought = clean.transactions.groupBy("fullvisitorid").agg(F.count(F.lit(1)).alias("purchases"))
    return reports.pageview_lift(clean.visitors.join(bought, "fullvisitorid", "left"))


def publish_reports(clean: CleanModel) -> DataFrame:
    """(report, item, value): the location, channel and visitor reports as one table of figures.

    All of them read the stored clean tables; the purchases are joined once and stored.
    """
    facts = stage(build_purchase_facts(clean), "purchase-facts")
    per_geo = {"revenue": lambda geo: revenue_by_geo(facts, geo), "revenue_share": lambda geo: revenue_share_by_geo(facts, geo),
               "avg_quantity": lambda geo: avg_quantity_by_geo(facts, geo),
               "avg_session_quantity": lambda geo: avg_session_quantity_by_geo(clean, geo)}
    found = {f"{name}_by_{geo}": report(geo) for name, report in per_geo.items() for geo in reports.GEOS}
    found["channel_conversion"] = channel_conversion(clean)
    figures = [df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("item"),
                         F.col(df.columns[1]).cast("double").alias("value")) for name, df in found.items()]
    lift = buyer_pageview_lift(clean)
    figures.append(lift.select(F.lit("buyer_pageview_lift").alias("report"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in lift.columns]))))
    return reduce(DataFrame.unionByName, figures)


def categories_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """(location, category) of every purchase of a catalogue product where both are known, sorted."""
    return (facts.where(F.col(geo).isNotNull() & F.col("productcategory").isNotNull())
            .orderBy(geo, "productcategory", "transactionid").select(geo, "productcategory"))


def product_counts_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """Purchases (rows, not units) per known location and catalogue product name."""
    return facts.where(F.col(geo).isNotNull() & F.col("name").isNotNull()).groupBy(geo, "name").agg(
        F.count(F.lit(1)).alias("totalsold"))


def top_product_by_geo(facts: DataFrame, geo: str) -> DataFrame:
    """Most often bought catalogue product per known location, all ties kept."""
    return top_per_group(product_counts_by_geo(facts, geo), [geo], "totalsold").select(geo, "name", "totalsold", "rank")


def fill_missing_revenue(all_sessions: DataFrame) -> DataFrame:
    """Purchases with their total revenue, estimated from product revenue where it is missing.

    The estimate is the least-squares line through all purchases that have both amounts. Its
    sums are taken over whole cents, exactly, so the line is the same whatever order the
    rows come in. With fewer than two different product revenues there is no line.
    """
    cents = lambda c: (F.col(c) * 100).cast("decimal(18,0)")
    bought = model.hit_purchases(model.distinct_hits(all_sessions)).select(
        *model.VISIT, F.col("productsku").alias("sku"), micros_to_currency("productrevenue").alias("productrevenue"),
        micros_to_currency("totaltransactionrevenue").alias("total"))
    x, y = F.col("x"), F.col("y")
    n, sx, sy, sxy, sxx = bought.where("productrevenue IS NOT NULL AND total IS NOT NULL").select(
        cents("productrevenue").alias("x"), cents("total").alias("y")).agg(
        F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * y), F.sum(x * x)).first()
    estimate = F.lit(None).cast("double")
    spread = n * int(sxx or 0) - int(sx or 0) ** 2
    if spread:
        slope = Fraction(n * int(sxy) - int(sx) * int(sy), spread)
        base = (int(sy) - slope * int(sx)) / n / 100
        estimate = F.lit(float(base)) + F.lit(float(slope)) * F.col("productrevenue").cast("double")
    return bought.select(*model.VISIT, "sku", "productrevenue",
                         F.coalesce(F.col("total").cast("double"), estimate).alias("totalrevenue"),
                         F.col("total").isNull().alias("estimated"))


def link_analytics_products(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Analytics purchases with the SKU that their unit price points to.

    A SKU that the buyer saw at that price wins over one that anyone saw at it; ``basis``
    says which it was. Each lookup holds one row per price, or per visitor and price, and is
    stored first, so that a small one is broadcast by its real size and a common price in a
    large one can be split.
    """
    seen = (all_sessions.where("productprice IS NOT NULL AND productsku IS NOT NULL")
            .select("fullvisitorid", F.col("productprice").alias("price"), "productsku").distinct())
    only = lambda n, sku: [F.count(F.lit(1)).alias(n), F.min("productsku").alias(sku)]
    by_price = stage(seen.select("price", "productsku").distinct().groupBy("price")
                     .agg(*only("candidates", "price_sku")), "skus-by-price")
    by_visitor = stage(seen.where("fullvisitorid IS NOT NULL").groupBy("fullvisitorid", "price")
                       .agg(*only("own_candidates", "own_sku")), "skus-by-visitor-and-price")
    bought = model.purchase_tuples(analytics).withColumn("price", F.col("unit_price").cast("decimal(20,0)"))
    linked = bought.join(by_price, "price", "left").join(by_visitor, ["fullvisitorid", "price"], "left")
    own, single = F.col("own_candidates") == 1, F.col("candidates") == 1
    return linked.select(
        *model.ANALYTICS_PURCHASE_TUPLE,
        F.when(own, F.col("own_sku")).when(single, F.col("price_sku")).alias("sku"),
        F.when(own, "visitor").when(single, "price").when(F.col("candidates") > 1, "ambiguous")
         .otherwise("unmatched").alias("basis"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


# Reference SQL (DuckDB dialect), written as literal restatements of the definitions.

FILL_MISSING_REVENUE_SQL = f"""WITH bought AS (
  SELECT visitid, fullvisitorid, productsku AS sku, {model.sql_money('productrevenue')} AS productrevenue,
         {model.sql_money('totaltransactionrevenue')} AS total
  FROM (SELECT DISTINCT * FROM all_sessions) WHERE {model.PURCHASE_SQL}),
line AS (SELECT regr_slope(total, productrevenue) AS b, regr_intercept(total, productrevenue) AS a,
    count(DISTINCT productrevenue) AS points FROM bought WHERE total IS NOT NULL AND productrevenue IS NOT NULL)
SELECT visitid, fullvisitorid, sku, productrevenue,
       COALESCE(CAST(total AS DOUBLE), CASE WHEN points > 1 THEN a + b * productrevenue END) AS totalrevenue,
       total IS NULL AS estimated
FROM bought, line"""

LINK_ANALYTICS_PRODUCTS_SQL = """WITH bought AS (
  SELECT DISTINCT visitid, fullvisitorid, revenue, units_sold, unit_price FROM analytics
  WHERE revenue IS NOT NULL OR units_sold IS NOT NULL),
fits AS (SELECT productprice, count(DISTINCT productsku) AS n, min(productsku) AS sku
  FROM all_sessions WHERE productsku IS NOT NULL GROUP BY productprice),
own AS (SELECT fullvisitorid, productprice, count(DISTINCT productsku) AS n, min(productsku) AS sku
  FROM all_sessions WHERE productsku IS NOT NULL GROUP BY fullvisitorid, productprice)
SELECT b.*, CASE WHEN o.n = 1 THEN o.sku WHEN f.n = 1 THEN f.sku END AS sku,
       CASE WHEN o.n = 1 THEN 'visitor' WHEN f.n = 1 THEN 'price' WHEN f.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS basis,
       COALESCE(f.n, 0) AS candidates
FROM bought b LEFT JOIN fits f ON f.productprice = b.unit_price
LEFT JOIN own o ON o.productprice = b.unit_price AND o.fullvisitorid = b.fullvisitorid"""

# Surrogate ids are left out: their order is not part of the definition.
PURCHASE_FACTS_SQL = f"""WITH {model.PURCHASES_CTE_SQL.strip()},
{model.SKU_CATEGORY_CTE_SQL.strip()},
bought AS (
  SELECT visitid, fullvisitorid, date, channelgrouping, productsku AS sku, productquantity,
         {model.sql_money('totaltransactionrevenue')} AS totaltransactionrevenue
  FROM hits WHERE {model.PURCHASE_SQL}
  UNION ALL
  SELECT visitid, fullvisitorid, (SELECT min(date) FROM analytics a
           WHERE a.visitid = t.visitid AND a.fullvisitorid = t.fullvisitorid), NULL, NULL,
         TRY_CAST(units_sold AS INTEGER),
         COALESCE({model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')},
                  CAST(TRY_CAST(units_sold AS INTEGER) * {model.sql_money('unit_price')} AS DECIMAL(18,2)))
  FROM new_tuples t)
SELECT visitid, fullvisitorid, date, channelgrouping, country, city, b.sku, name, productcategory,
       productquantity, totaltransactionrevenue
FROM bought b LEFT JOIN visitor_geo USING (fullvisitorid)
LEFT JOIN products p ON p.sku = b.sku
LEFT JOIN sku_category c ON c.productsku = p.sku"""

_FIGURES_SQL = {
    **{f"revenue_by_{geo}": sql for geo, sql in (("city", reports.REVENUE_BY_CITY_SQL), ("country", reports.REVENUE_BY_COUNTRY_SQL))},
    **{f"revenue_share_by_{geo}": sql for geo, sql in (
        ("city", reports.REVENUE_SHARE_BY_CITY_SQL), ("country", reports.REVENUE_SHARE_BY_COUNTRY_SQL))},
    **{f"avg_quantity_by_{geo}": sql for geo, sql in (
        ("city", reports.AVG_QUANTITY_BY_CITY_SQL), ("country", reports.AVG_QUANTITY_BY_COUNTRY_SQL))},
    **{f"avg_session_quantity_by_{geo}": sql for geo, sql in (
        ("city", reports.AVG_SESSION_QUANTITY_BY_CITY_SQL), ("country", reports.AVG_SESSION_QUANTITY_BY_COUNTRY_SQL))},
    "channel_conversion": reports.CHANNEL_CONVERSION_SQL,
}
PUBLISH_REPORTS_SQL = "\nUNION ALL ".join([
    *(f"SELECT '{name}' AS report, item, CAST(value AS DOUBLE) AS value FROM ({sql}) AS t(item, value)" for name, sql in _FIGURES_SQL.items()),
    *(f"SELECT 'buyer_pageview_lift', '{column}', {column} FROM ({reports.BUYER_PAGEVIEW_LIFT_SQL})"
      for column in ("aveviewsconversion", "compare_to_overall"))])
