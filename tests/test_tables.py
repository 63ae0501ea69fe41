"""Table storage: new tables never overwrite, replacements go to new folders."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException

from clickmart import jobs
from clickmart.plans.stored_model import StoredModel
from clickmart.sources.tables import latest_table, replace_table, stage, stored_bytes, write_table


def test_write_table_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(1,)], "k int")
    path = os.path.join(scratch, "t.parquet")
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)


def test_replace_table_reads_itself_and_every_session_gets_the_latest(spark, scratch):
    first = replace_table(spark.createDataFrame([(1,), (2,)], "k int"), "numbers", scratch)
    second = replace_table(first.where("k > 1"), "numbers", scratch)
    assert [r.k for r in latest_table(spark.newSession(), "numbers", scratch).collect()] == [2]
    assert (first.count(), second.count()) == (2, 1)
    with pytest.raises(FileNotFoundError):
        latest_table(spark, "letters", scratch)


def test_a_stopped_run_is_completed_and_finished_tables_stay(spark, small_dir, scratch):
    whole = tempfile.mkdtemp(prefix="clickmart-test-")
    jobs.normalize_all(spark, small_dir, output_dir=whole)
    read = lambda folder: {name: sorted(map(str, df.collect())) for name, df in StoredModel(spark, folder).tables().tables().items()}
    # What a run leaves that stopped while it wrote the third table.
    for name in ("keyed_hits", "transactions"):
        shutil.copytree(f"{whole}/{name}.parquet", f"{scratch}/{name}.parquet")
    shutil.copytree(f"{whole}/sessions.parquet", f"{scratch}/unfinished-sessions.parquet-00ff", ignore=shutil.ignore_patterns("_SUCCESS"))
    finished = os.stat(f"{scratch}/transactions.parquet/_SUCCESS").st_mtime_ns
    jobs.normalize_all(spark, small_dir, output_dir=scratch)
    assert read(scratch) == read(whole)
    assert os.stat(f"{scratch}/transactions.parquet/_SUCCESS").st_mtime_ns == finished


def test_stage_keeps_rows_and_reports_size(spark):
    staged = stage(spark.range(100).withColumnRenamed("id", "k"), "range")
    assert staged.count() == 100
    assert stored_bytes(staged) > 0


def test_stored_model_validates_like_the_built_one(spark, small_dir, scratch):
    jobs.normalize_all(spark, small_dir, output_dir=scratch).collect()
    stored = {(r.kind, r.relation): r.violations
              for r in jobs.validate_stored_model(spark, scratch).collect()}
    built = {(r.kind, r.relation): r.violations
             for r in jobs.validate_clean_model(spark, small_dir).collect()}
    assert stored == built
