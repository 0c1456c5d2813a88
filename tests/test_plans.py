"""Plan shape and invariants of the feature table, and smaller operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rowcheck import normalised
from staykit.functions.text import render_template
from staykit.operators.filters import filter_rows
from staykit.operators.inference import ModelStep, run_step
from staykit.plans import feature_jobs as J
from staykit.plans.features import build_stay_features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_jvm_only_and_scans_each_feed_once(spark, small_dir):
    plan = _plan(J.feature_table(spark, small_dir))
    assert not re.search(r"Python|ArrowEval|MapInPandas|BatchEvalPython", plan)
    assert plan.count("lab_results.parquet") == 1
    assert plan.count("vital_signs.parquet") == 1
    assert "severity_vars.parquet" not in plan  # adds no column, so the join is removed


def test_masked_table_never_reads_outcomes(spark, small_dir):
    assert "stay_outcomes.parquet" not in _plan(J._masked(spark, small_dir))


def test_results_survive_repartitioning(spark, odd_dir):
    src = J.load_feature_sources(spark, odd_dir)
    shuffled = {k: v.repartition(7) for k, v in src.items()}
    assert normalised(build_stay_features(**shuffled).collect()) == \
        normalised(build_stay_features(**src).collect())


def test_long_in_list_keeps_the_listed_rows(spark, small_dir):
    feats = J.feature_table(spark, small_dir).cache()
    try:
        ids = [r[0] for r in feats.select("patientunitstayid").collect()]
        values = ids[::2] + list(range(1, 5_000))
        long = filter_rows(feats, "patientunitstayid", "in", values)
        assert sorted(r[0] for r in long.select("patientunitstayid").collect()) == sorted(ids[::2])
    finally:
        feats.unpersist()  # a cached table would stand in for later plans of the same query


def test_render_template_keeps_braces_and_nulls(spark):
    # Made-up topic rows for the test.
    df = spark.createDataFrame([("sleep", "nurses"), (None, "x")], "topic string, audience string")
    out = df.select(render_template("Topic: {topic}\\nFor {audience} {{literal}}",
                                    topic=F.col("topic"), audience=F.col("audience"))).collect()
    assert out[0][0] == "Topic: sleep\\nFor nurses {literal}" and out[1][0] is None
    with pytest.raises(KeyError):
        render_template("{missing}")


def test_pre_process_runs_before_the_prompt(spark):
    df = spark.createDataFrame([(1, "  a note  ")], "id long, text string")
    step = ModelStep("out", "text", lambda prompt, mission, params: f"<{prompt}>",
                     instruction="Do it.", pre_process=lambda t: t.strip().upper())
    assert run_step(df, step).first()["out"] == "<Do it.\n\nA NOTE>"


def test_feature_drift_matches_brute_force(spark):
    from staykit.plans.features import feature_drift
    # Made-up builds for the test: stay 3 only before, stay 4 only after.
    before = spark.createDataFrame([(1, 10.0, "a", True), (2, None, "b", False), (3, 5.0, None, None)],
                                   "patientunitstayid long, x double, s string, f boolean")
    after = spark.createDataFrame([(1, 10.0, "a", False), (2, 7.0, "b", False), (4, 1.0, "c", True)],
                                  "patientunitstayid long, x double, s string, f boolean")
    rows = {r["column"]: r for r in feature_drift(before, after).collect()}
    assert [rows[c]["position"] for c in ("x", "s", "f")] == [1, 2, 3]
    x, s, f = rows["x"], rows["s"], rows["f"]
    assert (x.rows_before, x.rows_after, x.nulls_before, x.nulls_after) == (3, 3, 1, 0)
    assert (x.mean_before, x.mean_after, x.changed) == (7.5, 6.0, 1)
    assert (s.nulls_before, s.mean_before, s.changed) == (1, None, 0)
    assert (f.nulls_before, f.mean_after, f.changed) == (1, 1 / 3, 1)


def test_stay_lookup_filter_reaches_every_scan(spark, small_dir):
    plan = _plan(J.stay_lookup(spark, small_dir, stay_id=100000001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 4  # stays, outcomes, labs, vitals; severity is pruned
    for line in scans:
        assert "EqualTo(patientunitstayid,100000001)" in line, line


def test_head_aggregates_events_of_the_first_stays_only(spark, small_dir):
    plan = _plan(J.feature_head(spark, small_dir, 5))
    assert plan.count("LeftSemi") >= 4  # stays, outcomes, labs and vitals
