"""Merging hit exports into the stored clean model: complete, linked, and safe to repeat."""

from __future__ import annotations

import shutil
import tempfile

import pytest

from clickmart import jobs
from clickmart.plans import cleaning, model
from clickmart.plans.stored_model import StoredModel
from clickmart.sources.exports import parse_export_lines
from clickmart.sources.tables import raw_tables


@pytest.fixture(scope="module")
def clean_dir(spark, medium_dir):
    folder = tempfile.mkdtemp(prefix="clickmart-test-")
    jobs.normalize_all(spark, medium_dir, output_dir=folder)
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def _tables(spark, folder):
    return {name: _rows(df) for name, df in StoredModel(spark, folder).tables().tables().items()}


def test_merge_updates_every_table_and_a_second_run_changes_nothing(spark, medium_dir, clean_dir):
    t = raw_tables(spark, medium_dir)
    before = _tables(spark, clean_dir)
    touched = jobs.merge_session_exports(spark, medium_dir, clean_dir).collect()
    stored = StoredModel(spark, clean_dir)
    after = _tables(spark, clean_dir)
    # Only what analytics brought can go, where hits now cover its visit.
    base = {name: set(_rows(stored.base(name))) for name in ("sessions", "actions", "transactions")}
    for name, rows in base.items():
        assert rows <= set(after[name])
    assert len(after["actions"]) - len(before["actions"]) > 0
    assert stored.merged("hit").where(model.is_purchase()).count() == sum(r.new_purchases for r in touched)
    assert not jobs.validate_stored_model(spark, clean_dir).where("kind = 'primary' AND violations > 0").count()
    assert not stored.actions.join(stored.sessions, "sessionid", "left_anti").count()

    # Visitors and categories are those of all hits, old and new.
    good = parse_export_lines(t.session_export_lines).rows.select(*t.all_sessions.columns)
    hits = t.all_sessions.unionByName(good)
    assert after["visitors"] == _rows(cleaning.build_visitors(hits))
    assert after["products"] == _rows(cleaning.build_products(t.products, hits))
    assert len(after["actions"]) == model.distinct_hits(hits).count()

    assert jobs.merge_session_exports(spark, medium_dir, clean_dir).count() == 0
    assert _tables(spark, clean_dir) == after

    # A run that stopped before its commit: the rows are there, the commit is not.
    stopped = tempfile.mkdtemp(prefix="clickmart-test-")
    shutil.copytree(clean_dir, stopped, dirs_exist_ok=True, ignore=shutil.ignore_patterns("000000000002"))
    assert _tables(spark, stopped) == before
    jobs.merge_session_exports(spark, medium_dir, stopped)
    assert _tables(spark, stopped) == after
