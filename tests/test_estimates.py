"""Percentile sketches, request counts, name matching and bootstrap intervals against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staykit.operators.intervals import accuracy_intervals
from staykit.operators.percentiles import finish_percentiles, merge_percentile_state, percentile_state
from staykit.operators.request_counts import count_matches
from staykit.sources.catalog import read_source
from staykit.sources.schemas import SOURCE_SCHEMAS
from staykit.streaming.percentiles_stream import current_percentiles, run_percentile_stream

KEY = "patientunitstayid"


@pytest.fixture(scope="module")
def values(spark, small_dir):
    """Heart rates and temperatures of each stay, by the rules for measures."""
    found = defaultdict(list)
    for row in read_source(spark, small_dir, "vital_signs").select(KEY, "heartrate", "temperature").collect():
        found[row[0], "heartrate"] += [row[1]] if row[1] is not None and math.isfinite(row[1]) else []
        text = (row[2] or "").strip()
        plain = text.lstrip("+-").replace(".", "", 1)
        found[row[0], "temperature"] += [float(text)] if plain.isascii() and plain.isdigit() and text[-1] != "." else []
    return found


def _check(rows, values):
    got = {(r[KEY], r["measure"]): r for r in rows if r["measure"] != "systemicsystolic"}
    assert got.keys() == values.keys() and len(rows) * 2 == len(got) * 3
    for at, found in values.items():
        r = got[at]
        assert r["value_count"] == len(found)
        if not found:
            assert r["median"] is None and r["p95"] is None
            continue
        for p, estimate in ((0.5, r["median"]), (0.95, r["p95"])):
            assert np.mean(np.array(found) < estimate) <= p + 0.01 and np.mean(np.array(found) <= estimate) >= p - 0.01
        assert r["median"] <= r["p95"]


def test_percentiles_of_merged_parts(spark, small_dir, values):
    vitals = read_source(spark, small_dir, "vital_signs")
    parts = [percentile_state(vitals.where(F.pmod(F.xxhash64("vitalperiodicid"), F.lit(3)) == i)) for i in range(3)]
    merged = merge_percentile_state(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    _check(finish_percentiles(merged).collect(), values)


def test_streamed_percentiles_survive_a_restart(spark, small_dir, values, tmp_path):
    vitals, arrivals = read_source(spark, small_dir, "vital_signs"), str(tmp_path / "arrivals")
    for late in (False, True):
        vitals.where((F.col("loadedat") >= "2025-07-01") == late).repartition(2).write.mode("append").parquet(arrivals)
        stream = (spark.readStream.schema(SOURCE_SCHEMAS["vital_signs"]).option("maxFilesPerTrigger", 1).parquet(arrivals))
        run_percentile_stream(stream, str(tmp_path / "changes"), str(tmp_path / "check")).awaitTermination()
    _check(current_percentiles(spark, str(tmp_path / "changes")).collect(), values)


def test_requests_count_what_they_match(spark):
    rng = random.Random(2)
    cells = [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice([None, math.nan, -0.0, 0.0, 1.5, math.inf, -3.25])) for _ in range(200)]
    table = spark.createDataFrame(cells, "n long, x double").repartition(3)
    operators = {"==": float.__eq__, "!=": float.__ne__, "<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__}
    literals = [-10.0, -3.25, 0.0, 1.0, 1.5, 2.5, 9.0, math.inf, math.nan, None]
    asked = [(i, c, o, v) for i, (c, o, v) in enumerate(
        (c, o, v) for c in ("n", "x", "other") for o in (*operators, "~") for v in literals)]
    asked += [asked[3]] * 50
    requests = spark.createDataFrame(asked, "id long, columnname string, operator string, literal double")
    got = count_matches(table, requests, ["n", "x"]).collect()
    assert len(got) == len(asked)
    for r in got:
        column = [c["nx".index(r.columnname)] for c in cells] if r.columnname != "other" and r.operator != "~" else []
        known = [] if r.literal is None or math.isnan(r.literal) else [float(c) for c in column if c is not None and c == c]
        assert r.matches == sum(operators[r.operator](c, r.literal) for c in known), r


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_intervals_are_close_to_a_plain_bootstrap(spark):
    rng = np.random.default_rng(8)
    right = {"a": rng.random(400) < 0.8, "b": rng.random(400) < 0.7, "c": rng.random(400) < 0.5}
    right["b"][:250] = right["a"][:250]  # answers that often agree
    rows = [(i, m, bool(r[i])) for m, r in right.items() for i in range(400) if m != "c" or i < 150]
    made = spark.createDataFrame(rows, f"{KEY} long, model string, correct boolean")
    got = {(r.model, r.other_model): r for r in accuracy_intervals(made.repartition(5)).collect()}
    assert accuracy_intervals(made).exceptAll(spark.createDataFrame(list(got.values()))).count() == 0
    assert got.keys() == {("a", None), ("b", None), ("c", None), ("a", "b"), ("a", "c"), ("b", "c")}
    for (model, other), r in got.items():
        n = 150 if "c" in (model, other) else 400
        gain = right[model][:n].astype(float) - (right[other][:n] if other else 0)
        draws = gain[rng.integers(0, n, (20000, n))].mean(axis=1)
        low, high = np.percentile(draws, [2.5, 97.5])
        assert r.stays == n and r.estimate == pytest.approx(gain.mean())
        assert abs(r.low - low) <= 0.1 * (high - low) + 1 / n and abs(r.high - high) <= 0.1 * (high - low) + 1 / n
