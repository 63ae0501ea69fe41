"""Analytics visits as actions of the stored model: rows, ids, links, and hits that arrive later."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.plans import action_merge, pipeline, purchases
from clickmart.plans.stored_model import StoredModel, merge_deliveries
from clickmart.sources.schemas import ALL_SESSIONS
from clickmart.sources.tables import raw_tables

from oracle import assert_same_rows


def _check_links(stored: StoredModel, added) -> None:
    """Every action has one session of its own visit, with a purchase exactly if it converted."""
    sessions = stored.sessions
    assert sessions.count() == sessions.select("sessionid").distinct().count()
    rows = added.join(sessions.withColumnsRenamed({"visitid": "v", "fullvisitorid": "f"}), "sessionid")
    assert rows.count() == added.count()
    assert not rows.where("visitid <> v OR fullvisitorid <> f OR converted <> (transactionid IS NOT NULL)").count()


def test_adds_every_new_row_once(spark, odd_dir, scratch):
    added = jobs.merge_analytics_actions(spark, odd_dir, scratch)
    assert_same_rows(added.drop("actionid", "sessionid"), odd_dir, action_merge.MERGED_ACTIONS_SQL)
    stored = StoredModel(spark, scratch)
    first = stored.base("actions").agg(F.max("actionid")).first()[0] + 1
    ids = sorted(r.actionid for r in added.collect())
    assert ids == list(range(first, first + len(ids))) and ids
    _check_links(stored, added)
    idle = stored.merged("session").where("transactionid IS NULL")
    columns = ["visitid", "fullvisitorid", "date", "timeonsite"]
    assert idle.count() == idle.select(*columns).distinct().count() > 0
    before = stored.actions.count(), stored.sessions.count()
    assert jobs.merge_analytics_actions(spark, odd_dir, scratch).count() == 0
    stored = StoredModel(spark, scratch)
    assert (stored.actions.count(), stored.sessions.count()) == before


def test_later_hits_take_the_place_of_merged_actions(spark, small_dir, scratch):
    t = raw_tables(spark, small_dir)
    pipeline.normalize(scratch, t.all_sessions, t.analytics, t.products, t.sales_by_sku, t.sales_report)
    added = action_merge.merge_actions(spark, scratch, t.all_sessions, t.analytics)
    visit = added.where("converted").first()
    # Made up for the test: a hit on a visit that only analytics held so far.
    hit = (t.all_sessions.limit(1).withColumn("visitid", F.lit(visit.visitid))
           .withColumn("fullvisitorid", F.lit(visit.fullvisitorid)).select(*ALL_SESSIONS.names))
    merge_deliveries(spark, scratch, t.all_sessions, hits=hit)
    stored = StoredModel(spark, scratch)
    assert stored.actions.where(F.col("visitid") == visit.visitid).count() == 1
    assert not stored.actions.join(stored.sessions, "sessionid", "left_anti").count()
    assert action_merge.merge_actions(spark, scratch, t.all_sessions, t.analytics).count() == 0
    assert purchases.channel_conversion(stored.tables()).count() > 0
