"""Bring newly arrived hit exports into a stored clean model, and show what that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.plans import cleaning, model
from clickmart.plans.stored_model import StoredModel, merge_deliveries
from clickmart.sources.exports import LOAD_SESSION_EXPORTS_SQL, parse_export_lines
from clickmart.sources.schemas import ALL_SESSIONS, VISITORS

TOUCHED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in VISITORS.fields)}, " \
          "is_new boolean, new_hits bigint, new_purchases bigint"


def _merge_lines(spark: SparkSession, clean_dir: str, lines: DataFrame, all_sessions: DataFrame) -> int | None:
    parsed = parse_export_lines(lines)
    return merge_deliveries(spark, clean_dir, all_sessions, hits=parsed.rows, quarantined=parsed.quarantine)


def merge_exports(spark: SparkSession, clean_dir: str, lines: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Merge export lines into the model of ``clean_dir``; returns the visitors they touch.

    New hits are the distinct good rows that neither the hit table nor an earlier merge
    holds; bad lines are kept aside in the same batch.
    """
    batch = _merge_lines(spark, clean_dir, lines, all_sessions)
    if batch is None:
        return spark.createDataFrame([], TOUCHED)
    stored = StoredModel(spark, clean_dir, until=batch)
    hits = stored.merged("hit", batch)
    known = all_sessions.select("fullvisitorid").unionByName(
        StoredModel(spark, clean_dir, until=batch - 1).merged("hit").select("fullvisitorid"))
    new = hits.where("fullvisitorid IS NOT NULL").groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("new_hits"), F.count_if(model.is_purchase()).alias("new_purchases"))
    seen = known.join(new.select("fullvisitorid"), "fullvisitorid", "left_semi").distinct().withColumn("seen", F.lit(True))
    return (stored.merged("visitor", batch).join(new, "fullvisitorid").join(seen, "fullvisitorid", "left")
            .select(*VISITORS.names, F.col("seen").isNull().alias("is_new"), "new_hits", "new_purchases"))


def refresh(spark: SparkSession, clean_dir: str, lines: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Merge export lines, and list every purchase that the model held before or holds now.

    ``change`` is 'kept', 'added' or 'removed'; ``source`` tells whether hits or analytics
    brought the purchase.
    """
    before = StoredModel(spark, clean_dir)
    _merge_lines(spark, clean_dir, lines, all_sessions)
    after = StoredModel(spark, clean_dir)
    rows = before.transactions.withColumn("held", F.lit(1)).unionByName(after.transactions.withColumn("held", F.lit(2)))
    columns = ["visitid", "fullvisitorid", "sku", "productquantity", "totaltransactionrevenue"]
    states = rows.groupBy("transactionid").agg(F.sum("held").alias("held"), F.first(F.struct(*columns)).alias("purchase"))
    from_analytics = after.merged("merged_purchase").select("transactionid", F.lit("analytics").alias("source"))
    change = F.when(F.col("held") == 1, "removed").when(F.col("held") == 2, "added").otherwise("kept")
    return states.join(from_analytics, "transactionid", "left").select(
        change.alias("change"), F.coalesce("source", F.lit("hits")).alias("source"), "purchase.*")


# Reference SQL (DuckDB dialect): the visitors that the first merge touches.
_HIT_COLUMNS = ", ".join(ALL_SESSIONS.names)
MERGE_SESSION_EXPORTS_SQL = f"""WITH good AS ({LOAD_SESSION_EXPORTS_SQL}),
new_hits AS (SELECT {_HIT_COLUMNS} FROM good EXCEPT SELECT {_HIT_COLUMNS} FROM all_sessions),
all_hits AS (SELECT {_HIT_COLUMNS} FROM all_sessions UNION ALL SELECT * FROM new_hits),
profiles AS ({cleaning.BUILD_VISITORS_SQL.replace('all_sessions', 'all_hits')})
SELECT p.fullvisitorid, p.country, p.city, p.totalviews,
       p.fullvisitorid NOT IN (SELECT fullvisitorid FROM all_sessions WHERE fullvisitorid IS NOT NULL) AS is_new,
       count(*) AS new_hits, count(*) FILTER ({model.PURCHASE_SQL}) AS new_purchases
FROM new_hits n JOIN profiles p ON p.fullvisitorid = n.fullvisitorid
GROUP BY p.fullvisitorid, p.country, p.city, p.totalviews"""


def _purchases_sql(hits: str) -> str:
    """Reference SQL: the purchases of both sources, given the name of the hit table."""
    tables = model.PURCHASES_CTE_SQL.replace("all_sessions", hits).strip()
    return f"""WITH {tables}
SELECT 'hits' AS source, visitid, fullvisitorid, productsku AS sku, productquantity,
       {model.sql_money('totaltransactionrevenue')} AS totaltransactionrevenue, to_json(h) AS identity
FROM hits h WHERE {model.PURCHASE_SQL}
UNION ALL
SELECT 'analytics', visitid, fullvisitorid, NULL, TRY_CAST(units_sold AS INTEGER),
       COALESCE({model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')},
                CAST(TRY_CAST(units_sold AS INTEGER) * {model.sql_money('unit_price')} AS DECIMAL(18,2))), to_json(t)
FROM new_tuples t"""


REFRESH_CLEAN_MODEL_SQL = f"""WITH good AS ({LOAD_SESSION_EXPORTS_SQL}),
every_hit AS (SELECT {_HIT_COLUMNS} FROM all_sessions UNION SELECT {_HIT_COLUMNS} FROM good),
old AS ({_purchases_sql('all_sessions')}),
new AS ({_purchases_sql('every_hit')})
SELECT CASE WHEN old.identity IS NULL THEN 'added' WHEN new.identity IS NULL THEN 'removed' ELSE 'kept' END AS change,
       COALESCE(old.source, new.source) AS source, COALESCE(old.visitid, new.visitid) AS visitid,
       COALESCE(old.fullvisitorid, new.fullvisitorid) AS fullvisitorid, COALESCE(old.sku, new.sku) AS sku,
       COALESCE(old.productquantity, new.productquantity) AS productquantity,
       COALESCE(old.totaltransactionrevenue, new.totaltransactionrevenue) AS totaltransactionrevenue
FROM old FULL JOIN new ON old.source = new.source AND old.identity = new.identity"""
