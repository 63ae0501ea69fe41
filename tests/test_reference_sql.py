"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys), so the SQL semantics of NULLs and duplicates are exercised.
"""

from __future__ import annotations

import pytest

from clickmart import jobs
from clickmart.plans import (
     reports,
    )

from oracle import assert_same_rows
SORTED_CASES = [
    (jobs.categories_by_city, reports.CATEGORIES_BY_CITY_SQL),
    (jobs.categories_by_country, reports.CATEGORIES_BY_COUNTRY_SQL),
    (jobs.backorder_exposure, reports.BACKORDER_EXPOSURE_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", SORTED_CASES, ids=_id)
def test_sorted_reports_match_in_order(spark, medium_dir, case):
    job, sql = case
    assert_same_rows(job(spark, medium_dir), medium_dir, sql, ordered=True)
