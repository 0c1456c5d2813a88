"""Streams that start again use the tables as they are then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcheck import normalised
from staykit.operators.scoring import score_replies, stay_labels
from staykit.plans.features import build_stay_features
from staykit.plans.prediction import prediction_prompts
from staykit.sources.catalog import read_sources
from staykit.sources.schemas import MASKED_COLUMNS
from staykit.streaming.prediction_stream import run_prediction_stream
from staykit.streaming.scoring_stream import run_scoring_stream

KEY = "patientunitstayid"


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return read_sources(spark, small_dir, ("stays", "stay_outcomes", "lab_results", "vital_signs", "prediction_replies"))


def test_stays_after_a_restart_get_the_events_of_that_time(spark, src, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt):
        calls.add(1)
        return '{"patient_id": 1, "prediction": "SURVIVED"}'  # made up for the test

    arrivals = str(tmp_path / "stays")
    outcomes, labs, vitals = src["stay_outcomes"], src["lab_results"], src["vital_signs"]
    first = F.col(KEY) % 2 == 0
    for part, seen in ((first, [t.where(first) for t in (outcomes, labs, vitals)]), (~first, [outcomes, labs, vitals])):
        src["stays"].where(part).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(src["stays"].schema).parquet(arrivals)
        run_prediction_stream(spark, stream, *seen, model, str(tmp_path / "report"), str(tmp_path / "check")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "report"))
    features = build_stay_features(src["stays"], outcomes, None, labs, vitals).select(*MASKED_COLUMNS)
    want = prediction_prompts(features).join(stay_labels(src["stays"], outcomes), KEY)
    assert normalised(got.select(KEY, "prompt", "actual").collect()) == normalised(
        want.select(KEY, "prompt", "label").collect())
    assert calls.value == src["stays"].count()


def test_replies_after_a_restart_meet_the_outcomes_of_that_time(spark, src, tmp_path):
    arrivals = str(tmp_path / "replies")
    first = F.col(KEY) % 2 == 0
    for part, stays in ((first, src["stays"].where(first)), (~first, src["stays"])):
        src["prediction_replies"].where(part).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(src["prediction_replies"].schema).parquet(arrivals)
        run_scoring_stream(spark, stream, stays, src["stay_outcomes"], str(tmp_path / "scores"),
                           str(tmp_path / "check")).awaitTermination()
    want = score_replies(src["prediction_replies"], stay_labels(src["stays"], src["stay_outcomes"]))
    got = spark.read.parquet(str(tmp_path / "scores"))
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())
