"""The command line lists every job and runs one."""

from __future__ import annotations

from clickmart.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = set(available_jobs())
    for expected in ("revenue_by_city", "normalize_all", "load_session_exports",
                     "stream_merge_analytics", "data_quality_report", "build_actions"):
        assert expected in names
    assert "cleaning_first_key" not in names


def test_run_writes_a_report(spark, small_dir, scratch):
    assert main(["run", "channel_conversion", small_dir, "--output", scratch, "--show", "0"]) == 0
    assert spark.read.parquet(f"{scratch}/channel_conversion.parquet").count() > 0
