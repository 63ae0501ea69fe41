"""Merging into the stored model: ids, definitions, order of deliveries, stops and rival writers."""

from __future__ import annotations

import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.plans import export_merge, model, pipeline, purchases, reports, stored_model
from clickmart.plans.stored_model import StoredModel, merge_deliveries
from clickmart.sources import increments
from clickmart.sources.exports import parse_export_lines
from clickmart.sources.schemas import ALL_SESSIONS
from clickmart.sources.tables import raw_tables, stored_bytes

from oracle import assert_same_rows


def _brute_force_sessions(tables_dir: str) -> set:
    """New sessions computed row by row with pandas, straight from the definition."""
    hits = pd.read_parquet(f"{tables_dir}/all_sessions.parquet")
    an = pd.read_parquet(f"{tables_dir}/analytics.parquet")
    known = set(hits["fullvisitorid"].dropna())
    visits = set(zip(hits["visitid"], hits["fullvisitorid"]))
    rows = an[an["fullvisitorid"].isin(known)]
    rows = rows[[(v, f) not in visits for v, f in zip(rows["visitid"], rows["fullvisitorid"])]]
    buying = rows[rows["revenue"].notna() | rows["units_sold"].notna()]
    buying_visits = set(zip(buying["visitid"], buying["fullvisitorid"]))
    days = {}
    for v, f, d, t in zip(rows["visitid"], rows["fullvisitorid"], rows["date"], rows["timeonsite"]):
        if (v, f) in buying_visits:
            days.setdefault((v, f), set()).add((pd.Timestamp(d).date(),
                                                None if t is None else int(t)))
    n_tuples = buying.drop_duplicates(
        ["visitid", "fullvisitorid", "revenue", "units_sold", "unit_price"]).groupby(
        ["visitid", "fullvisitorid"]).size()
    expected = set()
    for (v, f), n in n_tuples.items():
        for d, t in days[(v, f)]:
            expected.add((v, f, d, t, n))
    return expected


def _rows(df):
    return sorted(map(str, df.collect()))


def _purchases(stored: StoredModel) -> list[str]:
    """What the model holds, without the ids, which follow the order of merges."""
    return _rows(stored.transactions.drop("transactionid"))


def test_merge_appends_keys_after_maxima_and_matches_definition(spark, medium_dir, scratch):
    s_rows = jobs.merge_analytics(spark, medium_dir, scratch).collect()
    stored = StoredModel(spark, scratch)
    top = lambda table, key: stored.base(table).agg(F.max(key)).first()[0]
    max_tx, max_s = top("transactions", "transactionid"), top("sessions", "sessionid")
    tx_ids = sorted(r.transactionid for r in stored.merged("transaction").collect())
    assert tx_ids == list(range(max_tx + 1, max_tx + 1 + len(tx_ids)))
    assert sorted(r.sessionid for r in s_rows) == list(range(max_s + 1, max_s + 1 + len(s_rows)))
    assert {r.transactionid for r in s_rows} == set(tx_ids)

    # Per visit: each (date, time on site) pairs with every new transaction of the visit.
    got = {}
    for r in s_rows:
        got.setdefault((r.visitid, r.fullvisitorid, r.date, r.timeonsite), set()).add(
            r.transactionid)
    assert {k + (len(v),) for k, v in got.items()} == _brute_force_sessions(medium_dir)


def test_a_second_run_adds_nothing_and_late_purchases_are_added(spark, medium_dir, scratch):
    t = raw_tables(spark, medium_dir)
    first = jobs.merge_analytics(spark, medium_dir, scratch).collect()
    stored = StoredModel(spark, scratch)
    before = stored.transactions.count(), stored.sessions.count()
    assert len(first) > 0
    assert jobs.merge_analytics(spark, medium_dir, scratch).count() == 0
    stored = StoredModel(spark, scratch)
    assert (stored.transactions.count(), stored.sessions.count()) == before

    # Another purchase on a visit that was merged already.
    visit = first[0]
    late = (t.analytics.where((F.col("visitid") == visit.visitid) & (F.col("fullvisitorid") == visit.fullvisitorid))
            .limit(1).withColumn("units_sold", F.lit("77")).withColumn("revenue", F.lit("1230000")))
    batch = merge_deliveries(spark, scratch, t.all_sessions, analytics=late)
    after = StoredModel(spark, scratch)
    assert {(r.visitid, r.fullvisitorid) for r in after.merged("session", batch).collect()} == {(visit.visitid, visit.fullvisitorid)}
    assert after.transactions.count() == before[0] + 1
    assert after.transactions.agg(F.max("transactionid")).first()[0] == before[0] + 1


def test_a_batch_that_was_never_committed_is_merged_again(spark, small_dir, scratch):
    jobs.merge_analytics(spark, small_dir, scratch)
    whole = StoredModel(spark, scratch)
    want = _rows(whole.transactions), _rows(whole.sessions)
    # What a run leaves that stopped just before its commit: rows that nothing refers to.
    stopped = tempfile.mkdtemp(prefix="clickmart-test-")
    shutil.copytree(scratch, stopped, dirs_exist_ok=True, ignore=shutil.ignore_patterns("commits"))
    assert StoredModel(spark, stopped).merged("transaction").isEmpty()
    jobs.merge_analytics(spark, small_dir, stopped)
    again = StoredModel(spark, stopped)
    assert (_rows(again.transactions), _rows(again.sessions)) == want


def test_of_two_writers_the_second_starts_again(spark, medium_dir, scratch, monkeypatch):
    t = raw_tables(spark, medium_dir)
    pipeline.store_hit_tables(scratch, t.all_sessions, ("transactions", "sessions"))
    half = F.xxhash64("visitid") % 2 == 0
    append, rivals = increments.append, []

    def late_append(rows, log_dir, batch):
        if not rivals:  # while the first merge writes, another one commits
            rivals.append(True)
            assert merge_deliveries(spark, scratch, t.all_sessions, analytics=t.analytics.where(half)) == 1
        return append(rows, log_dir, batch)

    monkeypatch.setattr(stored_model.increments, "append", late_append)
    assert merge_deliveries(spark, scratch, t.all_sessions, analytics=t.analytics) == 2
    stored = StoredModel(spark, scratch)
    got = stored.current("transaction")
    assert got.select("transactionid").distinct().count() == got.count()
    want = jobs.analytics_new_transactions(spark, medium_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_claims_go_to_one_writer(spark, scratch):
    assert increments.claim(spark, scratch, 3, "rows-a1")
    assert not increments.claim(spark, scratch, 3, "rows-b2")
    assert increments.committed(spark, scratch) == {3: f"{scratch}/rows-a1"}


def test_the_order_of_deliveries_does_not_matter(spark, medium_dir, scratch):
    t = raw_tables(spark, medium_dir)
    lines = parse_export_lines(t.session_export_lines).rows.select(*ALL_SESSIONS.names)
    every_hit = t.all_sessions.unionByName(lines).distinct()
    pipeline.normalize(scratch, t.all_sessions, t.analytics.limit(0), t.products, t.sales_by_sku, t.sales_report)
    deliveries = {"lines": {"hits": lines}, "analytics": {"analytics": t.analytics},
                  "some analytics": {"analytics": t.analytics.where("visitid % 3 = 0")}}
    for name in ("some analytics", "lines", "analytics"):
        merge_deliveries(spark, scratch, t.all_sessions, **deliveries[name])
    stored = StoredModel(spark, scratch)
    facts = purchases.build_purchase_facts(stored.tables())
    assert _rows(purchases.revenue_by_geo(facts, "country")) == _rows(reports.revenue_by_geo(every_hit, t.analytics, "country"))
    assert stored.transactions.count() == model.all_purchases(every_hit, t.analytics).count()
    assert not stored.sessions.join(stored.transactions, "transactionid", "left_anti").where("transactionid IS NOT NULL").count()
    assert not stored.actions.join(stored.sessions, "sessionid", "left_anti").count()


def test_refresh_lists_every_purchase_and_what_became_of_it(spark, odd_dir, scratch):
    folder = odd_dir
    jobs.normalize_all(spark, folder, output_dir=scratch)
    before = {r.transactionid: str(r) for r in StoredModel(spark, scratch).transactions.collect()}
    changes = jobs.refresh_clean_model(spark, folder, scratch).cache()
    assert_same_rows(changes, folder, export_merge.REFRESH_CLEAN_MODEL_SQL)
    after = {r.transactionid: str(r) for r in StoredModel(spark, scratch).transactions.collect()}
    assert all(after[k] == before[k] for k in after.keys() & before.keys())
    assert len(after.keys() & before.keys()) == changes.where("change = 'kept'").count()
    again = jobs.refresh_clean_model(spark, folder, scratch)
    assert again.where("change <> 'kept'").count() == 0 and again.count() == len(after)


def test_merged_rows_are_planned_by_their_real_size(spark, scratch):
    days = spark.range(20_000).select(
        F.col("id").alias("visitid"), F.sha2(F.col("id").cast("string"), 256).alias("fullvisitorid"),
        F.lit("2017-01-01").cast("date").alias("date"), F.lit(60).alias("timeonsite"))
    stored_model.StoredModel(spark, scratch).commit({"visit_day": days})
    merged = StoredModel(spark, scratch).merged("visit_day")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", stored_bytes(merged) // 2)
    try:
        plan = days.join(merged, model.VISIT, "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Broadcast" not in plan
    assert merged.count() == 20_000
