"""Business reports over the raw tables.

The geographic reports share one shape: purchases are first summed per
visitor (a map-side-combined aggregate, so a heavy buyer is pre-reduced),
joined to the visitor's resolved location, then summed per city or country.
The city and country variants are one function with a ``geo`` argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.money import micros_to_currency, percent, round_ratio
from clickmart.operators.relational import top_per_group
from clickmart.plans import model
from clickmart.sources.schemas import MONEY

GEOS = ("city", "country")


def _check_geo(geo: str) -> None:
    if geo not in GEOS:
        raise ValueError(f"geo must be one of {GEOS}, not {geo!r}")


def _geo_totals(all_sessions: DataFrame, analytics: DataFrame, geo: str) -> DataFrame:
    """Per location: purchases, revenue sum, quantity sum and count."""
    _check_geo(geo)
    per_visitor = model.purchases_by_visitor(model.all_purchases(all_sessions, analytics))
    located = per_visitor.join(model.visitor_locations(all_sessions), "fullvisitorid")
    return located.groupBy(geo).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity_sum").alias("quantity_sum"),
        F.sum("quantity_count").alias("quantity_count"),
    )


def revenue_by_geo(all_sessions: DataFrame, analytics: DataFrame, geo: str) -> DataFrame:
    """Total purchase revenue per city or country of the buyer; NULL is a group."""
    return revenue_of_totals(_geo_totals(all_sessions, analytics, geo), geo)


def revenue_of_totals(totals: DataFrame, geo: str) -> DataFrame:
    """``revenue_by_geo`` from per-location totals."""
    return totals.select(geo, F.col("revenue").cast(MONEY).alias("totaltransactionrevenue"))


def avg_quantity_by_geo(all_sessions: DataFrame, analytics: DataFrame, geo: str) -> DataFrame:
    """Mean quantity per purchase, rounded half away from zero to a whole number."""
    return avg_quantity_of_totals(_geo_totals(all_sessions, analytics, geo), geo)


def avg_quantity_of_totals(totals: DataFrame, geo: str) -> DataFrame:
    """``avg_quantity_by_geo`` from per-location totals."""
    average = round_ratio(F.col("quantity_sum"), F.col("quantity_count"), 0)
    return totals.select(geo, average.cast("int").alias("average"))


def revenue_share_by_geo(all_sessions: DataFrame, analytics: DataFrame, geo: str) -> DataFrame:
    """Each location's share of all purchase revenue, percent with three decimals."""
    return revenue_share_of_totals(_geo_totals(all_sessions, analytics, geo), geo)


def revenue_share_of_totals(totals: DataFrame, geo: str) -> DataFrame:
    """``revenue_share_by_geo`` from per-location totals.

    The total is summed over the per-location rows (one per city or country),
    a table small enough for one task; no cross join is needed.
    """
    grand = F.sum("revenue").over(Window.partitionBy())
    share = percent(F.col("revenue"), grand, 3)
    return totals.select(geo, share.alias("revenuepercent"))


def avg_session_quantity_by_geo(all_sessions: DataFrame, analytics: DataFrame,
                                geo: str) -> DataFrame:
    """Mean quantity per session row, sessions without a purchase counting as zero.

    A session row is either a purchase (quantity, NULL as 0) or a distinct
    visit-level tuple of non-purchase hits (0). Mean rounded to 2 decimals.
    """
    _check_geo(geo)
    purchases = model.all_purchases(all_sessions, analytics).select(
        "fullvisitorid", F.coalesce("quantity", F.lit(0)).alias("q"))
    idle = (all_sessions.where(~model.is_purchase())
            .select(*model.SESSION_COLUMNS).distinct()
            .select("fullvisitorid", F.lit(0).alias("q")))
    terms = purchases.unionByName(idle).groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("q").alias("q_sum"))
    located = terms.join(model.visitor_locations(all_sessions), "fullvisitorid")
    per_geo = located.groupBy(geo).agg(F.sum("terms").alias("terms"), F.sum("q_sum").alias("q_sum"))
    return per_geo.select(geo, round_ratio(F.col("q_sum"), F.col("terms"), 2).alias("average"))


def revenue_by_date(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Purchases and their revenue per local date, from both sources.

    A hit purchase counts on its own date, an analytics purchase on the first
    date its visit shows. Revenue is NULL on dates where no purchase has any.
    """
    from_hits = model.hit_purchases(model.distinct_hits(all_sessions)).select(
        "date", micros_to_currency("totaltransactionrevenue").alias("revenue"))
    tuples = model.analytics_purchase_amounts(model.new_visit_purchase_tuples(analytics, all_sessions))
    first_days = analytics.groupBy(*model.VISIT).agg(F.min("date").alias("date"))
    from_analytics = tuples.join(first_days, model.VISIT).select(
        "date", F.col("totaltransactionrevenue").alias("revenue"))
    return from_hits.unionByName(from_analytics).groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast(MONEY).alias("totaltransactionrevenue"))


def geo_summary(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per country of a visitor: visitors, purchases, revenue and revenue share.

    Every known visitor counts in their country, buyer or not. Purchases are
    summed per visitor before the join, so the join is one-to-one.
    """
    per_visitor = model.purchases_by_visitor(model.all_purchases(all_sessions, analytics))
    visitors = model.visitor_locations(all_sessions).select("fullvisitorid", "country")
    joined = visitors.join(per_visitor, "fullvisitorid", "left")
    per_country = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    grand = F.sum("revenue").over(Window.partitionBy())
    return per_country.select("country", "visitors", "purchases", "revenue",
                              percent(F.col("revenue"), grand, 3).alias("revenuepercent"))


def _catalogue_purchases(all_sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Hit purchases of catalogue SKUs with the buyer's location and product name."""
    purchases = model.hit_purchases(model.distinct_hits(all_sessions)).select(
        "fullvisitorid", "visitid", "productsku", "time")
    catalogue = products.select(F.col("sku").alias("productsku"), "name").where(
        "productsku IS NOT NULL")
    return (purchases.join(catalogue, "productsku")
            .join(model.visitor_locations(all_sessions), "fullvisitorid"))


def categories_by_geo(all_sessions: DataFrame, products: DataFrame, geo: str) -> DataFrame:
    """(location, category) of every purchase of a catalogue SKU, sorted.

    Rows repeat, one per purchase; both values must be known.
    """
    _check_geo(geo)
    rows = (_catalogue_purchases(all_sessions, products)
            .join(model.sku_categories(all_sessions), "productsku")
            .where(F.col(geo).isNotNull() & F.col("productcategory").isNotNull()))
    # A hash of the purchase breaks ties, so the range partitioning of the sort
    # can spread one very common (location, category) pair over several tasks.
    spread = F.xxhash64("fullvisitorid", "visitid", "productsku", "time").alias("__spread")
    return (rows.select(geo, "productcategory", spread)
            .orderBy(geo, "productcategory", "__spread")
            .drop("__spread"))


def product_counts_by_geo(all_sessions: DataFrame, products: DataFrame, geo: str) -> DataFrame:
    """Purchases (rows, not units) per known location and catalogue product name."""
    _check_geo(geo)
    return (_catalogue_purchases(all_sessions, products)
            .where(F.col(geo).isNotNull() & F.col("name").isNotNull())
            .groupBy(geo, "name").agg(F.count(F.lit(1)).alias("totalsold")))


def top_product_by_geo(all_sessions: DataFrame, products: DataFrame, geo: str) -> DataFrame:
    """Most often bought catalogue product per known location, all ties kept."""
    counts = product_counts_by_geo(all_sessions, products, geo)
    return top_per_group(counts, [geo], "totalsold").select(geo, "name", "totalsold", "rank")


def backorder_lead_time(products: DataFrame) -> DataFrame:
    """Backordered products' lead time against the catalogue mean, in percent.

    compare = (lead time / mean lead time - 1) x 100 = 100 (lead x n - total) / total,
    which is rounded exactly from integers. The catalogue total and count are
    one scalar pair computed first.
    """
    stats = products.agg(F.sum("restockingleadtime").alias("total"),
                         F.count("restockingleadtime").alias("n")).first()
    total, n = stats["total"], stats["n"]
    backordered = products.where(F.col("orderedquantity") > F.col("stocklevel"))
    if not n:
        return backordered.select("sku", "name", F.lit(None).cast("decimal(18,2)").alias("compare"))
    lead = F.col("restockingleadtime").cast("decimal(38,0)")
    numerator = (lead * F.lit(n) - F.lit(total)) * F.lit(100)
    return backordered.select("sku", "name",
                              round_ratio(numerator, F.lit(total), 2).alias("compare"))


def buyer_pageview_lift(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Mean page-view total of buyers (once per purchase) and its lift over all visitors."""
    views = model.visitor_profiles(all_sessions).select("fullvisitorid", "totalviews")
    per_visitor = model.purchases_by_visitor(model.all_purchases(all_sessions, analytics))
    return pageview_lift(per_visitor.join(views, "fullvisitorid", "right"))


def pageview_lift(weighted: DataFrame) -> DataFrame:
    """``buyer_pageview_lift`` from one row per visitor with their purchases and page views."""
    summary = weighted.agg(
        F.sum(F.col("purchases") * F.col("totalviews")).alias("buyer_views"),
        F.sum(F.when(F.col("totalviews").isNotNull(), F.col("purchases"))).alias("buyer_n"),
        F.sum("totalviews").alias("all_views"),
        F.count("totalviews").alias("all_n"),
    )
    ave = F.col("buyer_views").cast("double") / F.col("buyer_n").cast("double")
    overall = F.col("all_views").cast("double") / F.col("all_n").cast("double")
    return summary.select(ave.alias("aveviewsconversion"),
                          ((ave / overall - F.lit(1.0)) * F.lit(100.0)).alias("compare_to_overall"))


def channel_conversion(all_sessions: DataFrame) -> DataFrame:
    """Percent of each channel's actions that are purchases; never-converting channels omitted."""
    hits = model.distinct_hits(all_sessions)
    per_channel = hits.groupBy("channelgrouping").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(model.is_purchase()).alias("converting"))
    rate = F.when(F.col("channelgrouping").isNotNull(),
                  percent(F.col("converting"), F.col("actions"), 2))
    return (per_channel.where(F.col("converting") > 0)
            .select("channelgrouping", rate.alias("percentconverted")))


def unique_visitors_by_channel(all_sessions: DataFrame) -> DataFrame:
    """Distinct visitors per referrer channel; a visitor counts in each channel used."""
    return all_sessions.groupBy("channelgrouping").agg(
        F.count_distinct("fullvisitorid").alias("visitors"))


def approx_unique_visitors_by_channel(analytics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per channel over analytics.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% of the exact count. Each task keeps one sketch per
    channel, so a crawler's many rows cost nothing extra.
    """
    return analytics.groupBy("channelgrouping").agg(
        F.approx_count_distinct("fullvisitorid", rsd).cast("double").alias("visitors_estimate"))


def products_viewed_by_visitor(all_sessions: DataFrame) -> DataFrame:
    """Distinct hits per (visitor, SKU) pair."""
    return (model.distinct_hits(all_sessions)
            .where("fullvisitorid IS NOT NULL AND productsku IS NOT NULL")
            .groupBy("fullvisitorid", "productsku").agg(F.count(F.lit(1)).alias("views")))


def visitor_purchase_rate(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Visitors, buyers among them, and the buyer percentage."""
    buyers = (model.all_purchases(all_sessions, analytics).select("fullvisitorid")
              .distinct().withColumn("bought", F.lit(1)))
    visitors = model.known_visitors(all_sessions).join(buyers, "fullvisitorid", "left")
    summary = visitors.agg(F.count(F.lit(1)).alias("visitors"),
                           F.count("bought").alias("buyers"))
    return summary.select("visitors", "buyers",
                          percent(F.col("buyers"), F.col("visitors"), 2).alias("percent"))


def estimate_tax_factor(analytics: DataFrame) -> DataFrame:
    """Least-squares factor k in revenue = k x quantity x price (through the origin).

    k = sum(xy) / sum(x^2) over distinct rows with all three values positive;
    the sums are exact 38-digit decimals, divided once as doubles.
    """
    rows = analytics.distinct()
    y = F.col("revenue").try_cast("decimal(38,0)")
    q = F.col("units_sold").try_cast("decimal(38,0)")
    p = F.col("unit_price").cast("decimal(38,0)")
    training = rows.where((y > 0) & (q > 0) & (p > 0)).select((q * p).alias("x"), y.alias("y"))
    sums = training.agg(F.count(F.lit(1)).alias("rows_used"),
                        F.sum(F.col("x") * F.col("y")).alias("sxy"),
                        F.sum(F.col("x") * F.col("x")).alias("sxx"))
    factor = F.col("sxy").cast("double") / F.col("sxx").cast("double")
    return sums.select("rows_used", F.when(F.col("rows_used") > 0, factor).alias("tax_factor"))


def product_performance(products: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Per catalogue product: hit rows, purchases, units, revenue, category, backorder flag."""
    hits = model.distinct_hits(all_sessions).where("productsku IS NOT NULL")
    per_sku = hits.groupBy("productsku").agg(
        F.count(F.lit(1)).alias("hit_rows"),
        F.count_if(model.is_purchase()).alias("purchases"),
        F.sum(F.when(model.is_purchase(), F.col("productquantity"))).alias("units"),
        F.sum(F.when(model.is_purchase(), micros_to_currency("productrevenue"))).alias("revenue"),
    )
    catalogue = products.select("sku", "orderedquantity", "stocklevel")
    joined = (catalogue
              .join(per_sku, catalogue["sku"] == per_sku["productsku"], "left")
              .join(model.sku_categories(all_sessions).withColumnRenamed("productsku", "__sku"),
                    F.col("sku") == F.col("__sku"), "left"))
    return joined.select(
        "sku",
        F.coalesce("hit_rows", F.lit(0)).cast("long").alias("hit_rows"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        "productcategory",
        (F.col("orderedquantity") > F.col("stocklevel")).alias("backordered"),
    )


def revenue_by_channel(all_sessions: DataFrame) -> DataFrame:
    """Hit-table purchases and revenue per referrer channel, with each channel's share.

    Only hit purchases carry the channel of the purchasing hit, so analytics
    purchases are not counted here.
    """
    purchases = model.hit_purchases(model.distinct_hits(all_sessions))
    per_channel = purchases.groupBy("channelgrouping").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(micros_to_currency("totaltransactionrevenue")).cast(MONEY).alias("revenue"))
    grand = F.sum("revenue").over(Window.partitionBy())
    return per_channel.select("channelgrouping", "purchases", "revenue",
                              percent(F.col("revenue"), grand, 3).alias("revenuepercent"))


def category_revenue(all_sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, units and product revenue per leaf category of catalogue SKUs.

    Purchases of SKUs without a category form the NULL group.
    """
    catalogue = products.select(F.col("sku").alias("productsku")).where("productsku IS NOT NULL")
    purchases = (model.hit_purchases(model.distinct_hits(all_sessions))
                 .join(catalogue, "productsku", "left_semi")
                 .join(model.sku_categories(all_sessions), "productsku", "left"))
    return purchases.groupBy("productcategory").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("productquantity"), F.lit(0)).cast("long").alias("units"),
        F.sum(micros_to_currency("productrevenue")).cast(MONEY).alias("revenue"))


def repeat_buyer_share(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per country of the buyer: buyers, buyers who bought on two or more visits, and
    that share in percent. Purchases from both sources count."""
    per_buyer = model.all_purchases(all_sessions, analytics).groupBy("fullvisitorid").agg(
        F.count_distinct("visitid").alias("visits"))
    located = per_buyer.join(model.visitor_locations(all_sessions), "fullvisitorid")
    per_country = located.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("visits") >= 2).alias("repeat_buyers"))
    return per_country.select("country", "buyers", "repeat_buyers",
                              percent(F.col("repeat_buyers"), F.col("buyers"), 2)
                              .alias("percent"))


def channel_by_country(all_sessions: DataFrame) -> DataFrame:
    """Per (country of the visitor, referrer channel): distinct visitors, distinct hits
    and hit purchases. A visitor's country is resolved as everywhere else, so one
    visitor counts under one country (NULL a group) but in every channel used."""
    hits = model.distinct_hits(all_sessions).where("fullvisitorid IS NOT NULL")
    per_visitor = hits.groupBy("fullvisitorid", "channelgrouping").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(model.is_purchase()).alias("purchases"))
    located = per_visitor.join(model.visitor_locations(all_sessions), "fullvisitorid")
    return located.groupBy("country", "channelgrouping").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("hits").cast("long").alias("hits"),
        F.sum("purchases").cast("long").alias("purchases"))


def backorder_exposure(products: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Backordered catalogue products with the units bought in hit purchases and the
    shortfall, most-bought first (a distributed sort, no single-task ranking)."""
    bought = (model.hit_purchases(model.distinct_hits(all_sessions))
              .groupBy("productsku").agg(F.sum("productquantity").alias("units")))
    backordered = products.where(F.col("orderedquantity") > F.col("stocklevel"))
    joined = backordered.join(bought, backordered["sku"] == bought["productsku"], "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    exposure = joined.select(
        "sku", "name", units.alias("units_bought"),
        (F.col("orderedquantity") - F.col("stocklevel")).cast("long").alias("shortfall"),
        "restockingleadtime")
    return exposure.orderBy(F.col("units_bought").desc(), F.col("sku"))


# Reference SQL (DuckDB dialect), one statement per report, restating each
# definition literally over the raw tables.

_P = model.PURCHASE_SQL
_cents = "CAST(({}) * 100 AS HUGEINT)".format


def _geo_join(geo: str) -> str:
    return (f"FROM purchases p JOIN visitor_geo g ON g.fullvisitorid = p.fullvisitorid "
            f"GROUP BY g.{geo}")


def _revenue_by_geo_sql(geo: str) -> str:
    return (f"WITH {model.PURCHASES_CTE_SQL}\n"
            f"SELECT g.{geo}, CAST(sum(p.revenue) AS DECIMAL(18,2)) AS totaltransactionrevenue "
            f"{_geo_join(geo)}")


def _avg_quantity_by_geo_sql(geo: str) -> str:
    ratio = model.sql_round_ratio("sum(p.quantity)", "count(p.quantity)", 0)
    return (f"WITH {model.PURCHASES_CTE_SQL}\n"
            f"SELECT g.{geo}, CAST({ratio} AS INTEGER) AS average {_geo_join(geo)}")


def _revenue_share_by_geo_sql(geo: str) -> str:
    ratio = model.sql_round_ratio(f"{_cents('s.rev')} * 100", _cents("t.total"), 3)
    return (f"WITH {model.PURCHASES_CTE_SQL},\n"
            f"per_geo AS (SELECT g.{geo}, sum(p.revenue) AS rev {_geo_join(geo)}),\n"
            f"grand AS (SELECT sum(revenue) AS total FROM purchases)\n"
            f"SELECT s.{geo}, {ratio} AS revenuepercent FROM per_geo s, grand t")


def _avg_session_quantity_by_geo_sql(geo: str) -> str:
    ratio = model.sql_round_ratio("sum(t.q)", "count(*)", 2)
    return (f"WITH {model.PURCHASES_CTE_SQL},\n"
            f"terms AS (SELECT fullvisitorid, coalesce(quantity, 0) AS q FROM purchases\n"
            f"  UNION ALL SELECT fullvisitorid, 0 FROM (\n"
            f"    SELECT DISTINCT visitid, fullvisitorid, date, timeonsite, sessionqualitydim\n"
            f"    FROM hits WHERE NOT {_P}))\n"
            f"SELECT g.{geo}, {ratio} AS average FROM terms t JOIN visitor_geo g "
            f"ON g.fullvisitorid = t.fullvisitorid GROUP BY g.{geo}")


def _categories_by_geo_sql(geo: str) -> str:
    return (f"WITH {model.PURCHASES_CTE_SQL},{model.SKU_CATEGORY_CTE_SQL}\n"
            f"SELECT g.{geo}, c.productcategory FROM hits h\n"
            f"JOIN visitor_geo g ON g.fullvisitorid = h.fullvisitorid\n"
            f"JOIN sku_category c ON c.productsku = h.productsku\n"
            f"WHERE {_P} AND h.productsku IN (SELECT sku FROM products)\n"
            f"  AND g.{geo} IS NOT NULL AND c.productcategory IS NOT NULL\n"
            f"ORDER BY g.{geo}, c.productcategory")


def _product_counts_sql(geo: str) -> str:
    return (f"SELECT g.{geo}, pr.name, count(*) AS totalsold FROM hits h\n"
            f"JOIN visitor_geo g ON g.fullvisitorid = h.fullvisitorid\n"
            f"JOIN products pr ON pr.sku = h.productsku\n"
            f"WHERE {_P} AND g.{geo} IS NOT NULL\n"
            f"GROUP BY g.{geo}, pr.name HAVING pr.name IS NOT NULL")


REVENUE_BY_CITY_SQL = _revenue_by_geo_sql("city")
REVENUE_BY_COUNTRY_SQL = _revenue_by_geo_sql("country")
AVG_QUANTITY_BY_CITY_SQL = _avg_quantity_by_geo_sql("city")
AVG_QUANTITY_BY_COUNTRY_SQL = _avg_quantity_by_geo_sql("country")
REVENUE_SHARE_BY_CITY_SQL = _revenue_share_by_geo_sql("city")
REVENUE_SHARE_BY_COUNTRY_SQL = _revenue_share_by_geo_sql("country")
AVG_SESSION_QUANTITY_BY_CITY_SQL = _avg_session_quantity_by_geo_sql("city")
AVG_SESSION_QUANTITY_BY_COUNTRY_SQL = _avg_session_quantity_by_geo_sql("country")
CATEGORIES_BY_CITY_SQL = _categories_by_geo_sql("city")
CATEGORIES_BY_COUNTRY_SQL = _categories_by_geo_sql("country")
PRODUCT_COUNTS_BY_CITY_SQL = (f"WITH {model.PURCHASES_CTE_SQL}\n" + _product_counts_sql("city"))
TOP_PRODUCT_BY_COUNTRY_SQL = (
    f"WITH {model.PURCHASES_CTE_SQL},\ncounts AS ({_product_counts_sql('country')})\n"
    "SELECT country, name, totalsold, CAST(1 AS INTEGER) AS rank FROM counts c\n"
    "WHERE totalsold = (SELECT max(totalsold) FROM counts c2 WHERE c2.country = c.country)")

GEO_SUMMARY_SQL = f"""WITH {model.PURCHASES_CTE_SQL},
per_visitor AS (SELECT fullvisitorid, count(*) AS n, sum(revenue) AS rev
                FROM purchases GROUP BY fullvisitorid),
per_country AS (
  SELECT g.country, count(DISTINCT g.fullvisitorid) AS visitors,
         CAST(coalesce(sum(v.n), 0) AS BIGINT) AS purchases, sum(v.rev) AS revenue
  FROM visitor_geo g LEFT JOIN per_visitor v ON v.fullvisitorid = g.fullvisitorid
  GROUP BY g.country),
grand AS (SELECT sum(revenue) AS total FROM purchases)
SELECT s.country, s.visitors, s.purchases, CAST(s.revenue AS DECIMAL(18,2)) AS revenue,
       {model.sql_round_ratio(f"{_cents('s.revenue')} * 100", _cents('t.total'), 3)} AS revenuepercent
FROM per_country s, grand t"""

BACKORDER_LEAD_TIME_SQL = f"""WITH stats AS (
  SELECT sum(restockingleadtime) AS total, count(restockingleadtime) AS n FROM products)
SELECT p.sku, p.name,
       {model.sql_round_ratio('(p.restockingleadtime * s.n - s.total) * 100', 's.total', 2)} AS compare
FROM products p, stats s WHERE p.orderedquantity > p.stocklevel"""

BUYER_PAGEVIEW_LIFT_SQL = f"""WITH {model.PURCHASES_CTE_SQL},
views AS (SELECT fullvisitorid, sum(DISTINCT pageviews) AS totalviews
          FROM all_sessions WHERE fullvisitorid IS NOT NULL GROUP BY fullvisitorid),
buyers AS (SELECT CAST(sum(v.totalviews) AS DOUBLE) / CAST(count(v.totalviews) AS DOUBLE) AS ave
           FROM purchases p JOIN views v ON v.fullvisitorid = p.fullvisitorid),
overall AS (SELECT CAST(sum(totalviews) AS DOUBLE) / CAST(count(totalviews) AS DOUBLE) AS mean
            FROM views)
SELECT b.ave AS aveviewsconversion, (b.ave / o.mean - 1.0) * 100.0 AS compare_to_overall
FROM buyers b, overall o"""

CHANNEL_CONVERSION_SQL = f"""WITH hits AS (SELECT DISTINCT * FROM all_sessions)
SELECT channelgrouping,
       CASE WHEN channelgrouping IS NOT NULL THEN
         {model.sql_round_ratio(f'100 * count(*) FILTER (WHERE {_P})', 'count(*)', 2)} END
         AS percentconverted
FROM hits GROUP BY channelgrouping HAVING count(*) FILTER (WHERE {_P}) > 0"""

UNIQUE_VISITORS_BY_CHANNEL_SQL = """SELECT channelgrouping, count(DISTINCT fullvisitorid) AS visitors
FROM all_sessions GROUP BY channelgrouping"""

PRODUCTS_VIEWED_BY_VISITOR_SQL = """SELECT fullvisitorid, productsku, count(*) AS views
FROM (SELECT DISTINCT * FROM all_sessions)
WHERE fullvisitorid IS NOT NULL AND productsku IS NOT NULL
GROUP BY fullvisitorid, productsku"""

VISITOR_PURCHASE_RATE_SQL = f"""WITH {model.PURCHASES_CTE_SQL},
v AS (SELECT count(DISTINCT fullvisitorid) AS visitors FROM all_sessions),
b AS (SELECT count(DISTINCT fullvisitorid) AS buyers FROM purchases)
SELECT v.visitors, b.buyers, {model.sql_round_ratio('100 * b.buyers', 'v.visitors', 2)} AS percent
FROM v, b"""

ESTIMATE_TAX_FACTOR_SQL = """WITH rows AS (SELECT DISTINCT * FROM analytics),
t AS (SELECT CAST(TRY_CAST(units_sold AS BIGINT) AS HUGEINT) * unit_price AS x,
             CAST(TRY_CAST(revenue AS BIGINT) AS HUGEINT) AS y
      FROM rows WHERE TRY_CAST(revenue AS BIGINT) > 0 AND TRY_CAST(units_sold AS BIGINT) > 0
                  AND unit_price > 0)
SELECT count(*) AS rows_used,
       CASE WHEN count(*) > 0 THEN CAST(sum(x * y) AS DOUBLE) / CAST(sum(x * x) AS DOUBLE) END
         AS tax_factor
FROM t"""

PRODUCT_PERFORMANCE_SQL = f"""WITH hits AS (SELECT DISTINCT * FROM all_sessions),{model.SKU_CATEGORY_CTE_SQL},
per_sku AS (
  SELECT productsku, count(*) AS hit_rows, count(*) FILTER (WHERE {_P}) AS purchases,
         sum(productquantity) FILTER (WHERE {_P}) AS units,
         sum({model.sql_money('productrevenue')}) FILTER (WHERE {_P}) AS revenue
  FROM hits WHERE productsku IS NOT NULL GROUP BY productsku)
SELECT p.sku, CAST(coalesce(s.hit_rows, 0) AS BIGINT) AS hit_rows,
       CAST(coalesce(s.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(s.revenue AS DECIMAL(18,2)) AS revenue, c.productcategory,
       p.orderedquantity > p.stocklevel AS backordered
FROM products p LEFT JOIN per_sku s ON s.productsku = p.sku
LEFT JOIN sku_category c ON c.productsku = p.sku"""


REVENUE_BY_CHANNEL_SQL = f"""WITH hits AS (SELECT DISTINCT * FROM all_sessions),
per_channel AS (
  SELECT channelgrouping, count(*) AS purchases,
         sum({model.sql_money('totaltransactionrevenue')}) AS revenue
  FROM hits WHERE {_P} GROUP BY channelgrouping),
grand AS (SELECT sum(revenue) AS total FROM per_channel)
SELECT c.channelgrouping, c.purchases, CAST(c.revenue AS DECIMAL(18,2)) AS revenue,
       {model.sql_round_ratio(f"{_cents('c.revenue')} * 100", _cents('g.total'), 3)} AS revenuepercent
FROM per_channel c, grand g"""

CATEGORY_REVENUE_SQL = f"""WITH hits AS (SELECT DISTINCT * FROM all_sessions),{model.SKU_CATEGORY_CTE_SQL}
SELECT c.productcategory, count(*) AS purchases,
       CAST(coalesce(sum(h.productquantity), 0) AS BIGINT) AS units,
       CAST(sum({model.sql_money('h.productrevenue')}) AS DECIMAL(18,2)) AS revenue
FROM hits h LEFT JOIN sku_category c ON c.productsku = h.productsku
WHERE {_P} AND h.productsku IN (SELECT sku FROM products)
GROUP BY c.productcategory"""

REPEAT_BUYER_SHARE_SQL = f"""WITH {model.PURCHASES_CTE_SQL},
per_buyer AS (SELECT fullvisitorid, count(DISTINCT visitid) AS visits
              FROM purchases GROUP BY fullvisitorid)
SELECT g.country, count(*) AS buyers, count(*) FILTER (WHERE b.visits >= 2) AS repeat_buyers,
       {model.sql_round_ratio('100 * count(*) FILTER (WHERE b.visits >= 2)', 'count(*)', 2)} AS percent
FROM per_buyer b JOIN visitor_geo g ON g.fullvisitorid = b.fullvisitorid
GROUP BY g.country"""


CHANNEL_BY_COUNTRY_SQL = f"""WITH {model.PURCHASES_CTE_SQL}
SELECT g.country, h.channelgrouping, count(DISTINCT h.fullvisitorid) AS visitors,
       count(*) AS hits, count(*) FILTER (WHERE {_P}) AS purchases
FROM hits h JOIN visitor_geo g ON g.fullvisitorid = h.fullvisitorid
GROUP BY g.country, h.channelgrouping"""

BACKORDER_EXPOSURE_SQL = f"""WITH hits AS (SELECT DISTINCT * FROM all_sessions),
bought AS (SELECT productsku, sum(productquantity) AS units FROM hits WHERE {_P}
           GROUP BY productsku),
b AS (SELECT p.sku, p.name, CAST(coalesce(u.units, 0) AS BIGINT) AS units_bought,
             CAST(p.orderedquantity - p.stocklevel AS BIGINT) AS shortfall, p.restockingleadtime
      FROM products p LEFT JOIN bought u ON u.productsku = p.sku
      WHERE p.orderedquantity > p.stocklevel)
SELECT * FROM b ORDER BY units_bought DESC, sku"""

REVENUE_BY_DATE_SQL = f"""WITH {model.PURCHASES_CTE_SQL.strip()},
dated AS (
  SELECT date, {model.sql_money('totaltransactionrevenue')} AS revenue
  FROM hits WHERE {model.PURCHASE_SQL}
  UNION ALL
  SELECT (SELECT min(a.date) FROM analytics a
          WHERE a.visitid = t.visitid AND a.fullvisitorid = t.fullvisitorid),
         COALESCE({model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')},
                  CAST(TRY_CAST(units_sold AS INTEGER) * {model.sql_money('unit_price')} AS DECIMAL(18,2)))
  FROM new_tuples t)
SELECT date, count(*) AS purchases, CAST(sum(revenue) AS DECIMAL(18,2)) AS totaltransactionrevenue
FROM dated GROUP BY date"""
