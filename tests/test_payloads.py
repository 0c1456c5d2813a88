"""Payload text: JSON arrays, CSV prompt text and parsing payloads back to rows."""

from __future__ import annotations

import csv
import io
import json
import math

import pytest

from rowcheck import duck
from staykit.functions.numeric import plain_decimal_text
from staykit.plans import feature_jobs as J
from staykit.sources.payloads import records_from_json
from staykit.sources.schemas import MASKED_COLUMNS, MASKED_FEATURES_SCHEMA


def test_plain_decimal_text(spark):
    values = [160.0, 81.33, -0.5, 1e7, 12345678.9, 1.5e-4, -2.5e-5, 0.001, 1e20, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(df.x)).collect()]
    assert got == ["160.0", "81.33", "-0.5", "10000000.0", "12345678.9", "0.00015",
                   "-0.000025", "0.001", "100000000000000000000.0", "0.0"]
    for text, v in zip(got, values):
        assert float(text) == v and "E" not in text


def _py_csv_value(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, str):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\r\n') else v
    return str(v)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_prompt_csv_and_json_payloads(spark, request, which):
    source_dir = request.getfixturevalue(which)
    want = {r[0]: r for r in duck(source_dir).execute(J.MASKED_FEATURES_SQL).fetchall()}
    header = ",".join(MASKED_COLUMNS) + "\n"
    for sid, text in J.feature_prompt_csv(spark, source_dir).collect():
        row = want[sid]
        assert text == header + ",".join(_py_csv_value(v) for v in row) + "\n"
        parsed = next(csv.reader(io.StringIO(text.split("\n", 1)[1])))
        assert len(parsed) == len(MASKED_COLUMNS)
    for sid, payload in J.feature_payload_json(spark, source_dir).collect():
        objs = json.loads(payload)
        assert isinstance(objs, list) and len(objs) == 1
        assert list(objs[0]) == list(MASKED_COLUMNS)
        for v, w in zip(objs[0].values(), want[sid]):
            assert (v == w) or (isinstance(w, float) and math.isclose(v, w))


def test_records_from_json_shapes(spark):
    # Made-up payloads in every accepted shape.
    obj = {c: None for c in MASKED_COLUMNS}
    obj.update(patientunitstayid=7, age=50, gender='a "b", c', heartrate_max=90.5, has_wbc=True)
    payloads = [(1, json.dumps([obj])), (2, json.dumps(obj)), (3, " [] "), (4, ""), (5, None),
                (6, "  " + json.dumps([obj, obj]) + "\n")]
    df = spark.createDataFrame(payloads, "id long, payload string")
    rows = records_from_json(df, "payload", MASKED_FEATURES_SCHEMA, keep=["id"]).collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 6, 6]
    assert all(r["gender"] == 'a "b", c' and r["heartrate_max"] == 90.5 and r["has_wbc"] for r in rows)
