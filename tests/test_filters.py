"""Typed filters: hand-made cases and a brute-force check of the stored requests."""

from __future__ import annotations

import json
import re

import pytest

from rowcheck import duck
from staykit.operators.filters import FilterError, filter_rows
from staykit.plans import feature_jobs as J
from staykit.plans.features import build_stay_features
from staykit.sources.schemas import FEATURE_COLUMNS, STAY_FEATURES_SCHEMA


@pytest.fixture(scope="module")
def tiny(spark):
    """The four hand-made stays (made up for the test) and their feature table."""
    stays = spark.createDataFrame(
        [(1, 70, "Female", 160.0, 61.5), (2, 45, "Male", 181.0, 90.0),
         (3, 33, "Female", None, 55.0), (4, 58, "Male", 175.5, 80.2)],
        "patientunitstayid long, age long, gender string, admissionheight double, admissionweight double")
    outcomes = spark.createDataFrame(
        [(1, "ALIVE", 2.5), (1, "ALIVE", 2.5), (2, "Expired", 7.25), (3, None, 0.5), (9, "EXPIRED", 3.0)],
        "patientunitstayid long, actualicumortality string, actualiculos double")
    severity = spark.createDataFrame([(1,), (1,), (2,)], "patientunitstayid long")
    labs = spark.createDataFrame(
        [(1, "WBC x 1000"), (1, "bedside glucose"), (1, None), (2, "Lactate"),
         (2, "urinary creatinine"), (2, "total bilirubin"), (3, "sodium"), (9, "glucose")],
        "patientunitstayid long, labname string")
    vitals = spark.createDataFrame(
        [(1, 80.0, 120.0, "36.5"), (1, 81.0, None, "37.125"), (1, 83.0, 130.0, "n/a"),
         (2, 100.0, None, None), (4, None, None, "")],
        "patientunitstayid long, heartrate double, systemicsystolic double, temperature string")
    return build_stay_features(stays, outcomes, severity, labs, vitals).cache()


def test_hand_made_features(tiny):
    rows = {r["patientunitstayid"]: r for r in tiny.collect()}
    assert tiny.columns == list(FEATURE_COLUMNS)
    r1, r2, r3, r4 = rows[1], rows[2], rows[3], rows[4]
    assert (r1.lab_count, r1.has_wbc, r1.has_glucose, r1.has_lactate) == (3, True, True, False)
    assert (r1.heartrate_mean, r1.heartrate_max) == (81.33, 83.0)
    assert (r1.systemicsystolic_mean, r1.systemicsystolic_max) == (125.0, 130.0)
    assert (r1.temperature_mean, r1.temperature_max) == (36.81, 37.125)
    assert (r1.expired, r2.expired, r3.expired, r4.expired) == (False, True, False, False)
    assert (r2.has_creatinine, r2.has_lactate, r2.has_bilirubin, r2.has_wbc) == (True, True, True, False)
    assert (r2.systemicsystolic_mean, r2.temperature_mean) == (None, None)
    assert (r3.lab_count, r3.actualicumortality, r3.actualiculos, r3.heartrate_mean) == (1, None, 0.5, None)
    assert (r4.lab_count, r4.has_wbc, r4.heartrate_max, r4.temperature_max) == (None, False, None, None)


CASES = [
    ("age", "==", "45", [2]), ("age", ">=", 58.9, [1, 4]), ("admissionheight", "!=", 160, [2, 4]),
    ("expired", "==", "YES", [2]), ("expired", "==", "y", [1, 3, 4]),
    ("gender", "contains", "male", [1, 3]), ("gender", "contains", "^M", [2, 4]),
    ("age", "contains", "5", [2, 4]), ("patientunitstayid", "in", [1, 4, 9], [1, 4]),
    ("patientunitstayid", "in", [], []), ("age", "<", "٤٦", [2, 3]),
]
ERRORS = [
    ("age", "==", "58.9", "bad_value"), ("patientunitstayid", "in", 1, "not_a_list"),
    ("Age", "==", 45, "unknown_column"), ("age", "like", 45, "unknown_operator"),
    ("gender", "contains", 5, "contains_needs_text"), ("gender", "contains", "[", "bad_pattern"),
    ("admissionweight", ">", None, "bad_value"),
]


@pytest.mark.parametrize("column,op,value,want", CASES)
def test_filter_cases(tiny, column, op, value, want):
    got = sorted(r[0] for r in filter_rows(tiny, column, op, value).select("patientunitstayid").collect())
    assert got == want


@pytest.mark.parametrize("column,op,value,code", ERRORS)
def test_filter_errors(tiny, column, op, value, code):
    with pytest.raises(FilterError) as e:
        filter_rows(tiny, column, op, value)
    assert e.value.code == code


def _plain_answer(rows, column, op, raw):
    """Plain-Python statement of the request rules over feature rows (dicts)."""
    value = json.loads(raw)
    types = {f.name: f.dataType.simpleString() for f in STAY_FEATURES_SCHEMA.fields}
    if column not in types:
        return "unknown_column"
    t = types[column]
    if op == "in" and not isinstance(value, list):
        return "not_a_list"
    if op not in ("in", "contains"):
        try:
            if t == "bigint":
                if isinstance(value, str):
                    if not re.fullmatch(r"\s*[+-]?\d+\s*", value):
                        raise ValueError
                    value = int(value)
                elif isinstance(value, float):
                    value = int(value)
                elif not isinstance(value, int):
                    raise ValueError
            elif t == "double":
                if value is None or isinstance(value, (list, dict)):
                    raise ValueError
                value = float(value)
            elif t == "boolean":
                value = value.lower() in ("true", "1", "yes") if isinstance(value, str) else bool(value)
            elif not isinstance(value, str):
                value = str(value)
        except (TypeError, ValueError):
            return "bad_value"
    if op == "contains" and not isinstance(value, str):
        return "contains_needs_text"
    if op not in ("==", "!=", ">", "<", ">=", "<=", "contains", "in"):
        return "unknown_operator"
    if op == "contains":
        try:
            pattern = re.compile(value)
        except re.error:
            return "bad_pattern"
    keep = []
    for r in rows:
        v = r[column]
        if v is None:
            continue
        if op == "contains":
            text = str(v).lower() if isinstance(v, bool) else str(v)
            ok = pattern.search(text) is not None
        elif op == "in":
            ok = any(x is not None and not isinstance(x, bool) and type(x) is not str and
                     not isinstance(v, (str, bool)) and x == v or
                     (isinstance(x, str) and isinstance(v, str) and x == v) or
                     (isinstance(x, bool) and isinstance(v, bool) and x == v) for x in value)
        else:
            ok = {"==": v == value, "!=": v != value, ">": v > value, "<": v < value,
                  ">=": v >= value, "<=": v <= value}[op]
        if ok:
            keep.append(r["patientunitstayid"])
    return sorted(keep)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stored_requests_match_plain_python(spark, request, which):
    source_dir = request.getfixturevalue(which)
    con = duck(source_dir)
    cur = con.execute(J.STAY_FEATURES_SQL)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    got: dict = {}
    for rid, sid, err in J.filter_requests_batch(spark, source_dir).collect():
        got.setdefault(rid, []).append((sid, err))
    for rid, column, op, raw in con.execute(
            "SELECT requestid, columnname, operator, value FROM filter_requests").fetchall():
        want = _plain_answer(rows, column, op, raw)
        if isinstance(want, str):
            assert got[rid] == [(None, want)], (rid, column, op, raw)
        elif not want:
            assert got[rid] == [(None, None)], (rid, column, op, raw)
        else:
            assert sorted(s for s, _ in got[rid]) == want, (rid, column, op, raw)
