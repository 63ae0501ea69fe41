"""Surrogate keys and the keyed clean tables: dense, unique, stable, correctly linked."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.operators.keys import append_with_new_keys, number_rows
from clickmart.plans import cleaning, model
from clickmart.sources.tables import raw_tables

from oracle import run_sql


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    base = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"),
                                       (F.col("id") % 3).alias("w"))
    one = number_rows(base.repartition(1), "k", start=5).collect()
    many = number_rows(base.repartition(7), "k", start=5).collect()
    assert sorted(r.k for r in one) == list(range(5, 1005))
    assert {(r.v, r.w, r.k) for r in one} == {(r.v, r.w, r.k) for r in many}


def test_keys_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(0, 500).select((F.col("id") % 250).alias("v"), (F.col("id") % 7).alias("w")).distinct()
    numbered = [{tuple(r) for r in number_rows(rows, "k", buckets=n).collect()} for n in (1, 8, 200)]
    assert numbered[0] == numbered[1] == numbered[2]


def test_transaction_ids_do_not_depend_on_the_cluster(spark, small_dir):
    hits = cleaning.keyed_hits(raw_tables(spark, small_dir).all_sessions)
    carried = {tuple(r) for r in cleaning.transactions_from_hits(hits).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        assert {tuple(r) for r in jobs.build_transactions(spark, small_dir).collect()} == carried
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_conditional_numbering_leaves_others_null(spark):
    base = spark.range(0, 50)
    out = number_rows(base, {"all_rows": None, "even": F.col("id") % 2 == 0}).collect()
    assert sorted(r.all_rows for r in out) == list(range(1, 51))
    assert sorted(r.even for r in out if r.even is not None) == list(range(1, 26))
    assert all(r.even is None for r in out if r.id % 2)


def test_append_with_new_keys_continues_after_maximum(spark):
    target = spark.createDataFrame([(81,), (3,)], "k long")
    rows = spark.createDataFrame([("a",), ("b",)], "x string")
    assert sorted(r.k for r in append_with_new_keys(target, rows, "k").collect()) == [82, 83]
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in append_with_new_keys(empty, rows, "k").collect()) == [1, 2]


PURCHASES = """SELECT DISTINCT * FROM all_sessions
WHERE totaltransactionrevenue IS NOT NULL OR productrevenue IS NOT NULL"""


def test_transactions_are_distinct_purchase_hits_with_new_ids(spark, medium_dir):
    tx = jobs.build_transactions(spark, medium_dir)
    rows = tx.collect()
    assert sorted(r.transactionid for r in rows) == list(range(1, len(rows) + 1))
    _, purchases = run_sql(medium_dir, f"SELECT count(*) FROM ({PURCHASES})")
    assert len(rows) == purchases[0][0]
    again = {tuple(r) for r in jobs.build_transactions(spark, medium_dir).collect()}
    assert again == {tuple(r) for r in rows}


def test_sessions_hold_each_transaction_once(spark, medium_dir):
    sessions = jobs.build_sessions(spark, medium_dir).collect()
    assert sorted(r.sessionid for r in sessions) == list(range(1, len(sessions) + 1))
    tx_ids = [r.transactionid for r in sessions if r.transactionid is not None]
    assert len(tx_ids) == len(set(tx_ids))
    all_tx = {r.transactionid for r in jobs.build_transactions(spark, medium_dir).collect()}
    assert set(tx_ids) == all_tx
    _, tuples = run_sql(medium_dir, """SELECT count(*) FROM (
        SELECT DISTINCT visitid, fullvisitorid, date, timeonsite, sessionqualitydim FROM all_sessions
        WHERE NOT (totaltransactionrevenue IS NOT NULL OR productrevenue IS NOT NULL))""")
    assert len(sessions) == len(all_tx) + tuples[0][0]


def test_each_action_links_to_the_session_of_its_hit(spark, medium_dir):
    actions = jobs.build_actions(spark, medium_dir)
    sessions = jobs.build_sessions(spark, medium_dir)
    rows = actions.collect()
    assert sorted(r.actionid for r in rows) == list(range(1, len(rows) + 1))
    _, hits = run_sql(medium_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM all_sessions)")
    assert len(rows) == hits[0][0]
    # The whole session tuple and the transaction must be those of the hit itself.
    hits = {r.actionid: r for r in cleaning.keyed_hits(raw_tables(spark, medium_dir).all_sessions).collect()}
    by_id = {r.sessionid: r for r in sessions.collect()}
    for action in rows:
        hit, session = hits[action.actionid], by_id[action.sessionid]
        assert [session[c] for c in (*model.SESSION_COLUMNS, "transactionid")] == \
               [hit[c] for c in (*model.SESSION_COLUMNS, "transactionid")]


def test_clean_model_keys_hold_after_the_merge(spark, medium_dir):
    report = {(r.kind, r.relation): r.violations
              for r in jobs.validate_clean_model(spark, medium_dir).collect()}
    for relation in ("visitors.fullvisitorid", "sessions.sessionid", "actions.actionid",
                     "transactions.transactionid", "products.sku", "sales.sku"):
        assert report[("primary", relation)] == 0
    assert report[("foreign", "actions.sessionid->sessions.sessionid")] == 0
    assert report[("foreign", "sessions.transactionid->transactions.transactionid")] == 0
