"""Source lookup, CSV round trips, validation and the trained baseline."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rowcheck import duck
from staykit.plans import baseline, feature_jobs as J, quality_jobs as Q
from staykit.session import work_folder
from staykit.sources.catalog import MissingSourcesError, read_sources, source_inventory
from staykit.sources.csv_io import export_and_reload, read_csv_table, write_csv_table
from staykit.sources.schemas import FEATURE_SOURCES, SOURCE_SCHEMAS


def test_missing_sources_reported_together(spark, small_dir):
    folder = work_folder(spark, "partial_sources")
    os.makedirs(folder)
    for name in ("stays", "stay_outcomes"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(MissingSourcesError) as e:
        read_sources(spark, folder, FEATURE_SOURCES)
    assert e.value.missing == ["severity_vars", "lab_results", "vital_signs"]
    rows = {r["source"]: (r["present"], r["rows"]) for r in
            source_inventory(spark, folder, FEATURE_SOURCES).collect()}
    assert rows["stays"] == (True, 150) and rows["vital_signs"] == (False, None)


def test_csv_round_trip_keeps_text_nulls_and_types(spark):
    # Made-up rows with awkward text for the test.
    rows = [(1, ' Male', 'a "quoted", text', 1.5, True), (2, 'Femme ', '', None, None),
            (3, None, 'line\nbreak', -0.25, False), (4, 'Créatinine', '  ', 1e7, True)]
    df = spark.createDataFrame(rows, "id long, a string, b string, x double, f boolean")
    back = export_and_reload(df, work_folder(spark, "csv_round_trip"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_sources_read_back(spark, request, which):
    source_dir = request.getfixturevalue(which)
    folder = work_folder(spark, "csv_sources")
    for name in ("stays", "lab_results"):
        write_csv_table(spark.read.parquet(f"{source_dir}/{name}.parquet"), f"{folder}/{name}.csv")
        back = read_csv_table(spark, f"{folder}/{name}.csv", SOURCE_SCHEMAS[name])
        original = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_validation_counts(spark, odd_dir):
    rows = {(r["source"], r["rule"]): (r["rows_checked"], r["violations"])
            for r in Q.source_validation(spark, odd_dir).collect()}
    con = duck(odd_dir)
    n_labs, no_name = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE labname IS NULL) FROM lab_results").fetchone()
    assert rows[("lab_results", "name_missing")] == (n_labs, no_name)
    unknown = con.execute("SELECT count(*) FROM stay_outcomes WHERE patientunitstayid NOT IN "
                          "(SELECT patientunitstayid FROM stays)").fetchone()[0]
    assert rows[("stay_outcomes", "stay_unknown")][1] == unknown


def test_baseline_quality_and_repeatability(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first = baseline.mortality_baseline(spark, source_dir)
    second = baseline.mortality_baseline(spark, source_dir)
    a = {r[0]: (round(r[1], 9), r[2]) for r in first.collect()}
    assert a == {r[0]: (round(r[1], 9), r[2]) for r in second.collect()}
    assert all(0.0 <= p <= 1.0 for p, _ in a.values())
    feats = J.feature_table(spark, source_dir)
    labelled = spark.read.parquet(f"{source_dir}/stay_outcomes.parquet").select("patientunitstayid")
    held_out = (first.join(feats.select("patientunitstayid", F.col("expired").cast("double").alias("label")),
                           "patientunitstayid")
                .join(labelled, "patientunitstayid", "left_semi")
                .where(F.col("patientunitstayid") % 2 == 0))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held_out)
    assert auc >= 0.60


def test_validation_then_baseline_in_one_session(spark, small_dir):
    Q.source_validation(spark, small_dir).collect()
    assert baseline.mortality_baseline(spark, small_dir).count() == 150
