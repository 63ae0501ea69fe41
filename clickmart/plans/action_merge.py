"""Bring analytics visits into the stored actions table, so that channel reports cover both sources.

Hits become actions when the model is built. Analytics rows of visits that no hit covers become
actions here: one per distinct row, linked to the session of its visit, day, time on site and
purchase. Analytics has no hit time and no page, so those columns stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.money import integer_text
from clickmart.operators.keys import number_rows
from clickmart.operators.relational import absent_from, null_safe_join_condition
from clickmart.plans import model
from clickmart.plans.stored_model import IMPRESSION, StoredModel, merge_deliveries
from clickmart.sources.schemas import ACTIONS
from clickmart.sources.tables import stage

SESSION_ROW = [*model.VISIT, "date", "timeonsite", "transactionid"]


def _with_session_row(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Impressions with what names their session, as the struct ``of``: the visit's day, time and purchase."""
    bought = purchases.select(*[F.col(c).alias(f"bought_{c}") for c in model.ANALYTICS_PURCHASE_TUPLE],
                              F.col("transactionid").alias("transaction"))
    same = null_safe_join_condition(impressions, bought, [(c, f"bought_{c}") for c in model.ANALYTICS_PURCHASE_TUPLE])
    return impressions.join(bought, same, "left").select(*impressions.columns, F.struct(
        *model.VISIT, "date", integer_text("timeonsite").alias("timeonsite"), F.col("transaction").alias("transactionid")).alias("of"))


def _changes(stored: StoredModel, all_sessions: DataFrame, analytics: DataFrame) -> dict[str, DataFrame]:
    """The actions and sessions that the model lacks; empty if there are none."""
    hits = all_sessions.select(*model.VISIT).unionByName(stored.merged("hit").select(*model.VISIT))
    found = model.new_visit_rows(analytics.select(*IMPRESSION.names), hits).distinct()
    new = stage(absent_from(found, stored.merged("merged_impression"), IMPRESSION.names), "new-impressions")
    if new.isEmpty():
        return {}
    numbered = number_rows(new, "actionid", order_by=IMPRESSION.names, start=stored.next_id("actions", "action", "actionid"))
    rows = stage(_with_session_row(numbered, stored.current("merged_purchase")), "new-actions")
    held = stored.current("session").select("sessionid", *SESSION_ROW)
    lacking = stage(absent_from(rows.select("of.*").distinct(), held, SESSION_ROW), "missing-sessions")
    added = stage(number_rows(lacking, "sessionid", order_by=SESSION_ROW,
                              start=stored.next_id("sessions", "session", "sessionid")), "added-sessions")
    sessions = held.unionByName(added.select(*held.columns)).select(
        "sessionid", *[F.col(c).alias(f"session_{c}") for c in SESSION_ROW])
    same = [rows["of"][c].eqNullSafe(sessions[f"session_{c}"]) for c in SESSION_ROW]
    linked = stage(rows.join(sessions, same).select(*IMPRESSION.names, "actionid", "sessionid"), "linked-actions")
    return {"session": added, "merged_impression": linked,
            "action": linked.select(*[c for c in ACTIONS.names if c in linked.columns])}


def merge_actions(spark: SparkSession, clean_dir: str, all_sessions: DataFrame, analytics: DataFrame) -> DataFrame:
    """Add the new visits of ``analytics`` to the stored actions; returns the actions added.

    Their purchases are merged first, if they were not yet. ``converted`` tells whether the row
    records a purchase. Rows merged before add nothing, and actions of visits that hits cover
    later give way to the hits' own.
    """
    merge_deliveries(spark, clean_dir, all_sessions, analytics=analytics)
    batch = None
    while batch is None:
        stored = StoredModel(spark, clean_dir)
        parts = _changes(stored, all_sessions, analytics)
        batch = stored.commit(parts) if parts else 0
    return StoredModel(spark, clean_dir).merged("merged_impression", batch).select(
        "actionid", "sessionid", *model.VISIT, "channelgrouping", model.is_analytics_purchase().alias("converted"))


# Reference SQL (DuckDB dialect): the actions added to a new model, without their ids.
MERGED_ACTIONS_SQL = f"""SELECT visitid, fullvisitorid, channelgrouping,
       revenue IS NOT NULL OR units_sold IS NOT NULL AS converted
FROM (SELECT DISTINCT {', '.join(IMPRESSION.names)} FROM analytics) a
WHERE visitid IS NOT NULL AND fullvisitorid IN (SELECT fullvisitorid FROM all_sessions)
  AND NOT EXISTS (SELECT 1 FROM all_sessions s WHERE s.visitid = a.visitid AND s.fullvisitorid = a.fullvisitorid)"""
