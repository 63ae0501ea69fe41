"""How visitors behave over their visits, from both visit sources.

A **visit** is a distinct (visitid, fullvisitorid) of the hit table or of analytics;
``visitid`` is its start in Unix seconds. Rows of both tables are reduced to one row per
visit by aggregates that Spark combines before the shuffle, so repeated rows and a
crawler's many impressions cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.money import integer_text, percent
from clickmart.plans import model
from clickmart.sources.tables import stage

# Columns that both sources record for a visit.
SHARED_COLUMNS = {"date": "date", "channelgrouping": "string", "pageviews": "int", "timeonsite": "int"}


def combine_visit_sources(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """One row per visit of either source, with contradictory columns reconciled.

    The hit table's smallest value wins over the analytics one; ``conflicts`` counts the
    columns that show several values. Purchases are the hit table's where it has the visit.
    Every source row, purchases included, goes through one aggregate per visit, so no join
    is needed and no visit can get lost. Rows that say the same of a visit are merged first:
    hashing does that, while the smallest channel takes a sort of all rows that are left.
    """
    def part(df, source, purchases=False):
        values = [F.lit(None) if purchases else integer_text(c) if c == "timeonsite" else F.col(c)
                  for c in SHARED_COLUMNS]
        return df.select(
            *model.VISIT,
            *[(value if source == name else F.lit(None)).cast(t).alias(f"{name}_{c}")
              for name in ("hits", "analytics") for value, (c, t) in zip(values, SHARED_COLUMNS.items())],
            *[F.lit(source == name).alias(f"in_{name}") for name in ("hits", "analytics")],
            *[F.lit(int(purchases and source == name)).alias(f"{name}_purchases") for name in ("hits", "analytics")])

    rows = (part(all_sessions, "hits").distinct().unionByName(part(analytics, "analytics").distinct())
            .unionByName(part(all_sessions.where(model.is_purchase()).distinct(), "hits", purchases=True))
            .unionByName(part(model.purchase_tuples(analytics), "analytics", purchases=True)))
    sides = [f"{name}_{c}" for name in ("hits", "analytics") for c in SHARED_COLUMNS]
    visits = rows.groupBy(*model.VISIT).agg(
        F.max("in_hits").alias("in_hits"), F.max("in_analytics").alias("in_analytics"),
        *[F.min(c).alias(f"{c}_lo") for c in sides], *[F.max(c).alias(f"{c}_hi") for c in sides],
        F.sum("hits_purchases").alias("hits_purchases"), F.sum("analytics_purchases").alias("analytics_purchases"))
    several = [F.least(f"hits_{c}_lo", f"analytics_{c}_lo") < F.greatest(f"hits_{c}_hi", f"analytics_{c}_hi")
               for c in SHARED_COLUMNS]
    conflicts = sum((F.coalesce(s.cast("int"), F.lit(0)) for s in several), F.lit(0))
    return visits.select(
        *model.VISIT, "in_hits", "in_analytics",
        *[F.coalesce(f"hits_{c}_lo", f"analytics_{c}_lo").alias(c) for c in SHARED_COLUMNS],
        conflicts.cast("int").alias("conflicts"),
        F.when(F.col("in_hits"), F.col("hits_purchases")).otherwise(F.col("analytics_purchases")).alias("purchases"))


def buyer_journeys(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per buyer: channel of the first visit and of the first purchase, and what lay between.

    Visits up to the first purchase are counted by joining buyers, who are few, back to the
    visits, which are stored once for both passes. Rows without a visitor or visit id take
    no part.
    """
    rows = all_sessions.select(*model.VISIT, "channelgrouping", model.is_purchase().alias("bought")).unionByName(
        analytics.select(*model.VISIT, "channelgrouping", model.is_analytics_purchase().alias("bought")))
    visits = stage(rows.where("visitid IS NOT NULL AND fullvisitorid IS NOT NULL").groupBy(*model.VISIT).agg(
        F.min("channelgrouping").alias("channel"), F.max("bought").alias("bought")), "visits")
    visit = F.struct("visitid", "channel")
    buyers = visits.groupBy("fullvisitorid").agg(
        F.min(visit).alias("first"), F.min(F.when(F.col("bought"), visit)).alias("purchase")).where("purchase IS NOT NULL")
    until = visits.select("fullvisitorid", "visitid").join(buyers, "fullvisitorid").where("visitid <= purchase.visitid")
    return until.groupBy("fullvisitorid").agg(
        F.first("first").alias("first"), F.first("purchase").alias("purchase"),
        F.count(F.lit(1)).alias("visits_to_purchase")).select(
        "fullvisitorid", F.col("first.channel").alias("first_channel"),
        F.col("purchase.channel").alias("purchase_channel"), "visits_to_purchase",
        F.expr("(purchase.visitid - first.visitid) div 86400").alias("days_to_purchase"))


def visitor_retention(all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per cohort of new visitors: how many are active in each later month.

    A visitor's months are collected as a set, which holds at most one entry per calendar
    month of the exports however many visits there are.
    """
    rows = all_sessions.select(*model.VISIT, "date").unionByName(analytics.select(*model.VISIT, "date"))
    visits = rows.where("fullvisitorid IS NOT NULL AND date IS NOT NULL").groupBy(*model.VISIT).agg(F.min("date").alias("date"))
    months = visits.groupBy("fullvisitorid").agg(F.collect_set(F.trunc("date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # Everyone is active in the first month, so the largest count is the cohort's size.
    size = F.max("visitors").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", "visitors", percent(F.col("visitors"), size, 2).alias("percent"))


def products_viewed_together(all_sessions: DataFrame) -> DataFrame:
    """Pairs of SKUs that the same visitors viewed, with their lift over chance.

    Distinct views are stored before they meet themselves, which lets adaptive execution
    split a visitor who viewed a large part of the catalogue. The pairs are as many as the
    catalogue allows; they don't grow with the number of visits.
    """
    n_visitors = all_sessions.agg(F.count_distinct("fullvisitorid")).first()[0]
    views = stage(all_sessions.where("fullvisitorid IS NOT NULL AND productsku IS NOT NULL")
                  .select("fullvisitorid", "productsku").distinct(), "product-views")
    viewers = views.groupBy("productsku").agg(F.count(F.lit(1)).cast("double").alias("viewers"))
    one, other = (views.withColumnRenamed("productsku", c) for c in ("sku_a", "sku_b"))
    pairs = one.join(other, "fullvisitorid").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count(F.lit(1)).alias("visitors"))
    for sku in ("sku_a", "sku_b"):
        pairs = pairs.join(viewers.select(F.col("productsku").alias(sku), F.col("viewers").alias(f"{sku}_viewers")), sku)
    lift = F.col("visitors") * F.lit(float(n_visitors)) / (F.col("sku_a_viewers") * F.col("sku_b_viewers"))
    return pairs.select("sku_a", "sku_b", "visitors", lift.alias("lift"))


# Hits are ordered inside slices of a visit of this many milliseconds, so that one endless
# visit is spread over tasks; ``time`` is an int, which bounds the slices of a visit.
SLICE_MS = 600_000


def page_dwell_time(all_sessions: DataFrame) -> DataFrame:
    """Per site section: hits, exits and mean seconds until the visit's next hit.

    The next hit is the one with the smallest larger time: in the same slice of the visit,
    or else the first of the next slice that has any. A hit without a time is an exit.
    """
    slice_ = [*model.VISIT, "slice"]
    hits = model.distinct_hits(all_sessions).groupBy(*model.VISIT, "time", "pagepathlevel1").agg(
        F.count(F.lit(1)).alias("n")).withColumn("slice", F.floor(F.col("time") / SLICE_MS))
    later = Window.partitionBy(*slice_).orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, -1)
    firsts = hits.where("time IS NOT NULL").groupBy(*slice_).agg(F.min("time").alias("first_time"))
    following = firsts.select(*[F.col(c).alias(f"of_{c}") for c in slice_], F.lead("first_time").over(
        Window.partitionBy(*model.VISIT).orderBy("slice")).alias("next_slice_time"))
    same = (F.col("visitid").eqNullSafe(F.col("of_visitid")) & F.col("fullvisitorid").eqNullSafe(F.col("of_fullvisitorid"))
            & (F.col("slice") == F.col("of_slice")))
    timed = hits.withColumn("next_time", F.min("time").over(later)).join(following, same, "left").withColumn(
        "dwell", F.coalesce("next_time", "next_slice_time").cast("long") - F.col("time"))
    staying = F.when(F.col("dwell").isNotNull(), F.col("n"))
    return timed.groupBy("pagepathlevel1").agg(
        F.sum("n").alias("hits"),
        F.sum(F.when(F.col("dwell").isNull(), F.col("n")).otherwise(0)).alias("exits"),
        (F.sum(F.col("dwell") * F.col("n")) / F.sum(staying) / 1000).alias("avg_seconds"))


# Reference SQL (DuckDB dialect), written as literal restatements of the definitions.

COMBINE_VISIT_SOURCES_SQL = f"""WITH both_sources AS (
  SELECT visitid, fullvisitorid, 1 AS src, date, channelgrouping, pageviews, timeonsite FROM all_sessions
  UNION ALL SELECT visitid, fullvisitorid, 2, date, channelgrouping, pageviews, TRY_CAST(timeonsite AS INTEGER)
  FROM analytics),
hit_buys AS (SELECT visitid, fullvisitorid, count(*) AS n FROM (SELECT DISTINCT * FROM all_sessions)
  WHERE {model.PURCHASE_SQL} GROUP BY ALL),
analytics_buys AS (SELECT visitid, fullvisitorid, count(*) AS n FROM (
  SELECT DISTINCT visitid, fullvisitorid, revenue, units_sold, unit_price FROM analytics
  WHERE revenue IS NOT NULL OR units_sold IS NOT NULL) GROUP BY visitid, fullvisitorid),
visits AS (
  SELECT visitid, fullvisitorid, bool_or(src = 1) AS in_hits, bool_or(src = 2) AS in_analytics,
    {', '.join(f'COALESCE(min({c}) FILTER (src = 1), min({c}) FILTER (src = 2)) AS {c}' for c in SHARED_COLUMNS)},
    CAST({' + '.join(f'CAST(count(DISTINCT {c}) > 1 AS INTEGER)' for c in SHARED_COLUMNS)} AS INTEGER) AS conflicts
  FROM both_sources GROUP BY visitid, fullvisitorid)
SELECT v.*, COALESCE(CASE WHEN in_hits THEN h.n ELSE a.n END, 0) AS purchases
FROM visits v
LEFT JOIN hit_buys h ON h.visitid IS NOT DISTINCT FROM v.visitid AND h.fullvisitorid IS NOT DISTINCT FROM v.fullvisitorid
LEFT JOIN analytics_buys a ON a.visitid IS NOT DISTINCT FROM v.visitid AND a.fullvisitorid IS NOT DISTINCT FROM v.fullvisitorid"""

BUYER_JOURNEYS_SQL = f"""WITH visits AS (
  SELECT visitid, fullvisitorid, min(channelgrouping) AS channel, bool_or(bought) AS bought FROM (
    SELECT visitid, fullvisitorid, channelgrouping, {model.PURCHASE_SQL} AS bought FROM all_sessions
    UNION ALL SELECT visitid, fullvisitorid, channelgrouping, revenue IS NOT NULL OR units_sold IS NOT NULL FROM analytics)
  WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL GROUP BY visitid, fullvisitorid),
numbered AS (SELECT *, row_number() OVER w AS visit_no, first_value(visitid) OVER w AS first_visit,
    first_value(channel) OVER w AS first_channel
  FROM visits WINDOW w AS (PARTITION BY fullvisitorid ORDER BY visitid))
SELECT fullvisitorid, first_channel, channel AS purchase_channel, visit_no AS visits_to_purchase,
       (visitid - first_visit) // 86400 AS days_to_purchase
FROM numbered WHERE bought QUALIFY row_number() OVER (PARTITION BY fullvisitorid ORDER BY visitid) = 1"""

VISITOR_RETENTION_SQL = f"""WITH visits AS (
  SELECT fullvisitorid, date_trunc('month', min(date)) AS month FROM (
    SELECT visitid, fullvisitorid, date FROM all_sessions UNION ALL SELECT visitid, fullvisitorid, date FROM analytics)
  WHERE fullvisitorid IS NOT NULL AND date IS NOT NULL GROUP BY visitid, fullvisitorid),
cohorts AS (SELECT fullvisitorid, min(month) AS cohort_month FROM visits GROUP BY fullvisitorid),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month),
active AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
    count(DISTINCT fullvisitorid) AS visitors
  FROM visits JOIN cohorts USING (fullvisitorid) GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, months_later, visitors,
       {model.sql_round_ratio('100 * visitors', 'size', 2)} AS percent
FROM active JOIN sizes USING (cohort_month)"""

PRODUCTS_VIEWED_TOGETHER_SQL = """WITH views AS (SELECT DISTINCT fullvisitorid, productsku FROM all_sessions
  WHERE fullvisitorid IS NOT NULL AND productsku IS NOT NULL),
viewers AS (SELECT productsku, count(*) AS n FROM views GROUP BY productsku),
pairs AS (SELECT a.productsku AS sku_a, b.productsku AS sku_b, count(*) AS visitors
  FROM views a JOIN views b ON a.fullvisitorid = b.fullvisitorid AND a.productsku < b.productsku GROUP BY ALL)
SELECT sku_a, sku_b, visitors,
       CAST(visitors AS DOUBLE) * (SELECT count(DISTINCT fullvisitorid) FROM all_sessions) / (va.n * vb.n) AS lift
FROM pairs JOIN viewers va ON va.productsku = sku_a JOIN viewers vb ON vb.productsku = sku_b"""

PAGE_DWELL_TIME_SQL = """WITH hits AS (SELECT DISTINCT * FROM all_sessions),
moments AS (SELECT visitid, fullvisitorid, time,
    lead(time) OVER (PARTITION BY visitid, fullvisitorid ORDER BY time) AS next_time
  FROM (SELECT DISTINCT visitid, fullvisitorid, time FROM hits WHERE time IS NOT NULL))
SELECT pagepathlevel1, count(*) AS hits, count(*) FILTER (next_time IS NULL) AS exits,
       avg(next_time - m.time) / 1000 AS avg_seconds
FROM hits h LEFT JOIN moments m ON m.visitid IS NOT DISTINCT FROM h.visitid
  AND m.fullvisitorid IS NOT DISTINCT FROM h.fullvisitorid AND m.time = h.time
GROUP BY pagepathlevel1"""
