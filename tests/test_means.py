"""Exact rounded means: Spark against Python decimals on generated readings."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staykit.operators.events import vital_stats

# Readings with at most six decimals (the precision means are exact to), some missing.
reading = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=6,
                                             allow_nan=False, allow_infinity=False))
groups = st.lists(st.lists(reading, min_size=1, max_size=12), min_size=1, max_size=8)


def expected(values):
    present = [v for v in values if v is not None]
    if not present:
        return None, None
    mean = (sum(present) / Decimal(len(present))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(mean), float(max(present))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_rounded_mean_is_exact_half_up(spark, data):
    rows = [(g, None if v is None else float(v), None) for g, values in enumerate(data) for v in values]
    df = spark.createDataFrame(rows, "patientunitstayid long, heartrate double, temperature string")
    for frame in (df, df.repartition(5)):
        got = {r["patientunitstayid"]: (r["heartrate_mean"], r["heartrate_max"])
               for r in vital_stats(frame).collect()}
        for g, values in enumerate(data):
            assert got[g] == expected(values), (g, values)


def test_halves_round_up(spark):
    # 81.125 and -0.125 sit exactly on a half; half-up means towards +infinity for positives.
    df = spark.createDataFrame([(1, 81.0, None), (1, 81.25, None), (2, -0.25, None), (2, 0.0, None)],
                               "patientunitstayid long, heartrate double, temperature string")
    got = {r[0]: r[1] for r in vital_stats(df).select("patientunitstayid", "heartrate_mean").collect()}
    assert got[1] == 81.13
    assert got[2] == float(Decimal("-0.125").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("readings", [["100000000000000000", "80"], ["12345678901234567890"], [str(10 ** 23), "80"],
                                      [str(9 * 10 ** 31)] * 3, [str(10 ** 60), "80", "81"]])
def test_very_large_readings_count(spark, readings):
    df = spark.createDataFrame([(1, r, float(r)) for r in readings],
                               "patientunitstayid long, temperature string, heartrate double")
    row = vital_stats(df).first()
    mean = sum(map(float, readings)) / len(readings)
    assert row.temperature_mean == pytest.approx(mean) and row.heartrate_mean == pytest.approx(mean)
    assert row.temperature_max == row.heartrate_max == max(map(float, readings))
