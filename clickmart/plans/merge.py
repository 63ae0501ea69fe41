"""What the analytics export has to add to the clean model.

Analytics holds many visits the hit table lacks. For visitors the model already knows, those
visits' purchases become new transactions; ``plans.stored_model`` merges them into the stored
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.plans import model


def analytics_new_visits(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Visits of known visitors that analytics holds and the hit table lacks.

    ``analytics_rows`` counts the visit's distinct analytics rows, ignoring
    ``visitstarttime``. Most rows belong to unknown visitors or known visits, so
    the joins come before rows are made distinct.
    """
    new_rows = model.new_visit_rows(analytics.drop("visitstarttime"), all_sessions).distinct()
    return new_rows.groupBy(*model.VISIT).agg(F.count(F.lit(1)).alias("analytics_rows")) \
        .select("visitid", "fullvisitorid", "analytics_rows")


def analytics_new_transactions(analytics: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Purchases of new analytics visits, revenue filled as quantity x price when missing."""
    return model.analytics_purchase_amounts(
        model.new_visit_purchase_tuples(analytics, all_sessions))


# Reference SQL (DuckDB dialect) for the merge inputs.

ANALYTICS_NEW_VISITS_SQL = """SELECT visitid, fullvisitorid, count(*) AS analytics_rows
FROM (SELECT DISTINCT visitnumber, visitid, date, fullvisitorid, userid, channelgrouping,
             socialengagementtype, units_sold, pageviews, timeonsite, bounces, revenue, unit_price
      FROM analytics) a
WHERE visitid IS NOT NULL AND fullvisitorid IS NOT NULL
  AND fullvisitorid IN (SELECT fullvisitorid FROM all_sessions)
  AND NOT EXISTS (SELECT 1 FROM all_sessions s
                  WHERE s.visitid = a.visitid AND s.fullvisitorid = a.fullvisitorid)
GROUP BY visitid, fullvisitorid"""

ANALYTICS_NEW_TRANSACTIONS_SQL = f"""WITH {model.PURCHASES_CTE_SQL.strip()}
SELECT visitid, fullvisitorid,
       COALESCE({model.sql_money('TRY_CAST(revenue AS DECIMAL(38,0))')},
                CAST(TRY_CAST(units_sold AS INTEGER) * {model.sql_money('unit_price')}
                     AS DECIMAL(18,2))) AS totaltransactionrevenue,
       TRY_CAST(units_sold AS INTEGER) AS productquantity,
       {model.sql_money('unit_price')} AS productprice
FROM new_tuples"""
