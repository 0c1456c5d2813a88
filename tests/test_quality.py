"""Feed-quality measures, checked against DuckDB statements and exact counts."""

from __future__ import annotations

import pytest

from rowcheck import assert_same_rows, duck
from staykit.plans import quality_jobs as Q


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_measures(spark, request, which):
    source_dir = request.getfixturevalue(which)
    con = duck(source_dir)
    assert_same_rows(Q.orphan_source_rows(spark, source_dir),
                     con.execute(Q.ORPHAN_SOURCE_ROWS_SQL).fetchall())
    assert_same_rows(Q.redelivered_rows(spark, source_dir),
                     con.execute(Q.REDELIVERED_ROWS_SQL).fetchall())
    assert_same_rows(Q.late_event_rows(spark, source_dir),
                     con.execute(Q.LATE_EVENT_ROWS_SQL).fetchall())
    assert_same_rows(Q.lab_name_catalog_report(spark, source_dir),
                     con.execute(Q.LAB_NAME_CATALOG_SQL).fetchall())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lab_name_estimates_within_ten_percent(spark, request, which):
    source_dir = request.getfixturevalue(which)
    exact = {n: s for n, _, s, _ in duck(source_dir).execute(Q.LAB_NAME_CATALOG_SQL).fetchall()}
    got = {r["name"]: r["approx_stays"]
           for r in Q.lab_name_stay_counts_approx(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.1 * n, name
