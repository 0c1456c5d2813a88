"""Jobs on the course of a stay: its lab values, hourly vitals, early features and similar stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import readings
from staykit.operators.history import patient_history
from staykit.operators.shifts import level_shifts
from staykit.plans import landmarks, neighbours
from staykit.plans.feature_jobs import masked_feature_table, write_table
from staykit.session import work_folder
from staykit.sources.catalog import read_source, read_sources


def critical_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """First, last, lowest and highest value of the critical tests of each stay."""
    return readings.critical_lab_values(read_source(spark, source_dir, "lab_results"))


def heart_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each stay's heart rate moved to a new level: its stretches of steady heart rate."""
    return level_shifts(read_source(spark, source_dir, "vital_signs"))


def patient_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each patient's earlier stays tell at admission."""
    return patient_history(read_source(spark, source_dir, "stays"))


PATIENT_HISTORY_FEATURES_SQL = """
WITH ends AS (SELECT *, unitadmittime + to_minutes(unitdischargeoffset) AS ended FROM stays)
SELECT s.patientunitstayid, count(e.patientunitstayid) AS earlier_stays,
       count(*) FILTER (e.ended <= s.unitadmittime) AS finished_stays,
       arg_max(e.patientunitstayid, (e.ended, e.patientunitstayid)) FILTER (e.ended <= s.unitadmittime) AS last_stayid,
       (epoch_us(any_value(s.unitadmittime)) - epoch_us(max(e.ended) FILTER (e.ended <= s.unitadmittime))) / 3.6e9 AS hours_since_last,
       coalesce(sum(e.unitdischargeoffset) FILTER (e.ended <= s.unitadmittime), 0)::BIGINT AS finished_minutes
FROM stays s LEFT JOIN ends e ON e.uniquepid = s.uniquepid AND e.unitadmittime < s.unitadmittime
GROUP BY s.patientunitstayid
"""


def hourly_vitals(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the hourly series of each stay's vital signs."""
    return write_table(readings.hourly_vitals(read_source(spark, source_dir, "vital_signs")),
                       output_dir or work_folder(spark, "hourly_vitals"))


def landmark_features(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the training rows for early prediction: each stay as known 6, 12, 24 and 48 hours after admission."""
    src = read_sources(spark, source_dir, ("stays", "stay_outcomes", "lab_results", "vital_signs"))
    return write_table(landmarks.landmark_features(**src), output_dir or work_folder(spark, "landmark_features"))


def similar_stay_examples(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """For every stay, the five most similar stays with a known outcome."""
    features = masked_feature_table(spark, source_dir, output_dir)
    return neighbours.similar_stays(features, read_source(spark, source_dir, "stay_outcomes"))


CRITICAL_LAB_VALUES_SQL = """
WITH results AS (
    SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY labid ORDER BY loadedat DESC) = 1),
named AS (
    SELECT patientunitstayid, test, labresulttime, labid,
           CASE WHEN isfinite(labresult) THEN labresult END AS v
    FROM results, (VALUES ('wbc'), ('creatinine'), ('lactate'), ('bilirubin'), ('glucose')) t(test)
    WHERE contains(lower(labname), test))
SELECT patientunitstayid, test, count(*), count(v),
       first(v ORDER BY labresulttime, labid) FILTER (v IS NOT NULL),
       last(v ORDER BY labresulttime, labid) FILTER (v IS NOT NULL), min(v), max(v)
FROM named GROUP BY ALL
"""

HOURLY_VITALS_SQL = """
WITH readings AS (
    SELECT * FROM vital_signs QUALIFY row_number() OVER (PARTITION BY vitalperiodicid ORDER BY loadedat DESC) = 1),
hours AS (
    SELECT patientunitstayid AS stay, floor(observationoffset / 60)::BIGINT AS hour, count(*) AS readings,
           avg(heartrate) FILTER (isfinite(heartrate)) AS hr,
           avg(systemicsystolic) FILTER (isfinite(systemicsystolic)) AS bp,
           avg(CASE WHEN regexp_full_match(temperature, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
                    THEN trim(temperature)::DOUBLE END) AS t
    FROM readings GROUP BY ALL),
carried AS (
    SELECT *, last_value(CASE WHEN hr IS NOT NULL THEN hour END IGNORE NULLS) OVER w AS hr_at,
           last_value(CASE WHEN bp IS NOT NULL THEN hour END IGNORE NULLS) OVER w AS bp_at,
           last_value(CASE WHEN t IS NOT NULL THEN hour END IGNORE NULLS) OVER w AS t_at
    FROM hours WINDOW w AS (PARTITION BY stay ORDER BY hour))
SELECT c.stay, c.hour, c.readings, a.hr, c.hour - hr_at, b.bp, c.hour - bp_at, d.t, c.hour - t_at
FROM carried c
LEFT JOIN hours a ON a.stay = c.stay AND a.hour = hr_at
LEFT JOIN hours b ON b.stay = c.stay AND b.hour = bp_at
LEFT JOIN hours d ON d.stay = c.stay AND d.hour = t_at
"""
