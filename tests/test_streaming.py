"""Streams: same final result as the batch jobs, across batches, late rows and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from clickmart import jobs
from clickmart.plans import merge, pipeline
from clickmart.plans.stored_model import StoredModel
from clickmart.sources.tables import raw_tables
from clickmart.streaming import channel_revenue, merge_stream

from oracle import assert_same_rows


def _split_in_arrival_order(tables_dir: str, out_dir: str, parts: int) -> list[str]:
    """Cut the analytics table into consecutive files, preserving arrival order."""
    table = pq.read_table(f"{tables_dir}/analytics.parquet")
    os.makedirs(out_dir)
    paths = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out_dir, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], source_dir: str) -> None:
    os.makedirs(source_dir, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(source_dir, os.path.basename(p)))


def _same_rows(got, want):
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_merge_survives_restart_and_matches_batch(spark, medium_dir, scratch):
    chunks = _split_in_arrival_order(medium_dir, os.path.join(scratch, "chunks"), 5)
    source, clean, ckpt = (os.path.join(scratch, name) for name in ("source", "model", "checkpoint"))
    t = raw_tables(spark, medium_dir)
    pipeline.store_hit_tables(clean, t.all_sessions, ("transactions", "sessions"))

    def run(checkpoint=ckpt):
        stream = merge_stream.read_analytics_stream(spark, source, files_per_batch=1)
        merge_stream.start_merge_stream(stream, t.all_sessions, clean, checkpoint).awaitTermination()
        return StoredModel(spark, clean)

    _arrive(chunks[:3], source)
    first = run()
    assert first.version == 3  # one commit per file
    _arrive(chunks[3:], source)
    second = run()
    assert run().version == second.version == 5
    ids = [r.transactionid for r in second.transactions.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    batch = merge.analytics_new_transactions(t.analytics, t.all_sessions)
    _same_rows(merge_stream.appended_transactions(spark, clean), batch)

    # A stream that lost its progress sees every row again, and a batch merge does too.
    assert run(os.path.join(scratch, "new-checkpoint")).version == 5
    assert jobs.merge_analytics(spark, medium_dir, clean).count() == 0


def test_channel_revenue_stream_counts_resent_rows_once(spark, medium_dir, scratch):
    chunks = _split_in_arrival_order(medium_dir, os.path.join(scratch, "chunks"), 4)
    source = os.path.join(scratch, "source")
    result = os.path.join(scratch, "totals")
    ckpt = os.path.join(scratch, "checkpoint")

    def run():
        stream = merge_stream.read_analytics_stream(spark, source, files_per_batch=1)
        channel_revenue.start_channel_revenue_stream(stream, result, ckpt).awaitTermination()

    _arrive(chunks[:2], source)
    run()
    _arrive(chunks[2:], source)
    run()
    assert_same_rows(channel_revenue.current_totals(spark, result), medium_dir,
                     channel_revenue.CHANNEL_DAILY_REVENUE_SQL)
