"""Every job runs over empty raw tables and returns empty or zero results."""

from __future__ import annotations

import pytest

from clickmart.__main__ import available_jobs
from clickmart.sources.schemas import RAW_SCHEMAS
from clickmart.sources.tables import empty_table, table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in RAW_SCHEMAS:
        empty_table(spark, name).coalesce(1).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    if name == "validate_stored_model":
        pytest.skip("reads a stored clean model, not raw tables")
    rows = available_jobs()[name](spark, empty_dir).collect()
    for row in rows:
        for value in row:
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                # The prefix length is a parameter echoed back, not a count.
                assert value == 0 or name == "id_prefix_overlap", (name, row)
