"""Jobs over the stay feature table, each reading the sources from a folder.

Every function takes ``(spark, source_dir)`` plus optional parameters and
returns a DataFrame. Jobs that publish a table write it under the shared
checkpoint folder (or ``output_dir``) and return the table read back, so a
downstream action never recomputes the build.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.operators.dedup import one_row_per_key
from staykit.operators.events import finish_vital_state, lab_state, vital_state, vital_stats
from staykit.operators.filters import answer_requests, describe_table, filter_rows, head
from staykit.plans.features import build_stay_features, cohort_features, masked_features
from staykit.session import work_folder
from staykit.sources.catalog import read_source, read_sources
from staykit.sources.csv_io import export_and_reload
from staykit.sources.payloads import records_from_json, records_to_csv_text, records_to_json
from staykit.sources.schemas import (
    CRITICAL_LABS,
    FEATURE_SOURCES,
    KEY,
    MASKED_COLUMNS,
    MASKED_FEATURES_SCHEMA,
    STAY_FEATURES_SCHEMA,
)


def load_feature_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                         optional: Sequence[str] = ()) -> dict[str, DataFrame | None]:
    """Reads the five feature sources; names in ``optional`` are declared unavailable."""
    required = [n for n in FEATURE_SOURCES if n not in optional]
    src: dict[str, DataFrame | None] = dict(read_sources(spark, source_dir, required, fmt))
    for n in optional:
        src[n] = None
    return src


def feature_table(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """The feature table as a lazy plan (nothing is written)."""
    return build_stay_features(**load_feature_sources(spark, source_dir, fmt))


def write_table(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Writes Parquet and returns the written table read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stay_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Builds, writes and reloads the twenty-column feature table."""
    out = output_dir or work_folder(spark, "stay_features")
    return write_table(feature_table(spark, source_dir, fmt), out, STAY_FEATURES_SCHEMA)


def masked_feature_table(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Writes the prediction-safe table: the feature table without outcome columns."""
    src = load_feature_sources(spark, source_dir)
    masked = masked_features(src["stays"], src["lab_results"], src["vital_signs"],
                             src["severity_vars"])
    out = output_dir or work_folder(spark, "masked_features")
    return write_table(masked, out, MASKED_FEATURES_SCHEMA)


def features_without_optional_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with labs and vitals declared unavailable (typed defaults)."""
    src = load_feature_sources(spark, source_dir, optional=("lab_results", "vital_signs"))
    return build_stay_features(**src)


def stay_features_csv_export(spark: SparkSession, source_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Saves the feature table as header CSV and reloads it with its declared schema."""
    out = output_dir or work_folder(spark, "stay_features_csv")
    feats = feature_table(spark, source_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in STAY_FEATURES_SCHEMA.fields])
    return export_and_reload(feats, out).select(
        *[F.col(f.name).cast(f.dataType) for f in STAY_FEATURES_SCHEMA.fields])


def vital_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-stay mean and maximum of each vital measure, for every stay in the feed."""
    return vital_stats(read_source(spark, source_dir, "vital_signs"))


def first_day_vitals(spark: SparkSession, source_dir: str, hours: int = 24) -> DataFrame:
    """Per-stay vital statistics over the first ``hours`` after unit admission.

    Readings with an observation offset in [0, hours * 60) minutes count, so
    pre-admission and later readings are left out. ``readings`` counts every
    such row; means and maxima follow the same rules as the stay features.
    The offset filter is pushed into the scan.
    """
    vitals = read_source(spark, source_dir, "vital_signs")
    window = vitals.where((F.col("observationoffset") >= 0)
                          & (F.col("observationoffset") < hours * 60))
    return finish_vital_state(vital_state(window, count_rows=True), keep=("readings",))


def lab_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-stay lab row count and critical-test flags, for every stay in the feed."""
    return lab_state(read_source(spark, source_dir, "lab_results"))


def outcome_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole outcome row per stay id found in the outcome feed."""
    return one_row_per_key(read_source(spark, source_dir, "stay_outcomes"), KEY)


def cohort_feature_rows(spark: SparkSession, source_dir: str,
                        cohort_source: str = "prediction_replies") -> DataFrame:
    """Feature rows of the stays named in another table (by default, the replied stays)."""
    cohort = read_source(spark, source_dir, cohort_source)
    return cohort_features(feature_table(spark, source_dir), cohort)


def stay_lookup(spark: SparkSession, source_dir: str, stay_id: int = 100000001) -> DataFrame:
    """The feature row of one stay; the key filter reaches every source scan."""
    return filter_rows(feature_table(spark, source_dir), KEY, "==", stay_id)


def filter_features(spark: SparkSession, source_dir: str, column: str, operator: str,
                    value: Any) -> DataFrame:
    """Feature rows passing one typed filter (see :func:`staykit.operators.filters.filter_rows`)."""
    return filter_rows(feature_table(spark, source_dir), column, operator, value)


def filter_compare(spark: SparkSession, source_dir: str, column: str = "age",
                   operator: str = ">=", value: Any = 80) -> DataFrame:
    """Feature rows whose column compares true against a typed literal (default: age >= 80)."""
    return filter_features(spark, source_dir, column, operator, value)


def filter_contains(spark: SparkSession, source_dir: str, column: str = "gender",
                    pattern: str = "^M") -> DataFrame:
    """Feature rows whose column text matches a case-sensitive regex anywhere."""
    return filter_features(spark, source_dir, column, "contains", pattern)


def filter_in(spark: SparkSession, source_dir: str, column: str = "gender",
              values: Sequence[Any] = ("Male", "Female")) -> DataFrame:
    """Feature rows whose column equals one of the listed values exactly."""
    return filter_features(spark, source_dir, column, "in", list(values))


def feature_table_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name and type of each feature column, with the table's row count."""
    return describe_table(feature_table(spark, source_dir))


def feature_head(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` feature rows with the smallest stay ids; only their events are aggregated."""
    src = load_feature_sources(spark, source_dir)
    first = head(src["stays"].select(KEY), n, KEY)
    return head(build_stay_features(**{name: cohort_features(df, first) for name, df in src.items()}), n, KEY)


def stay_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct stay id of the feature table (which has one row per stay)."""
    return read_source(spark, source_dir, "stays").select(KEY).distinct()


def flag_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays with each critical lab flag set, against the table's row count."""
    feats = feature_table(spark, source_dir)
    totals = feats.agg(F.count(F.lit(1)).alias("stays"),
                       *[F.count_if(F.col(f"has_{k}")).alias(k) for k in CRITICAL_LABS])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("flag"), F.col(k).alias("stays_true"), F.col("stays").alias("stays"))
        for k in CRITICAL_LABS])))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, one row per column in table order, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(c).alias("column"),
                 F.col(f"c{i}").alias("nulls"))
        for i, c in enumerate(df.columns)])))


def feature_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the prediction-safe feature table."""
    src = load_feature_sources(spark, source_dir)
    masked = masked_features(src["stays"], src["lab_results"], src["vital_signs"],
                             src["severity_vars"])
    return null_profile(masked.select(*MASKED_COLUMNS))


def _masked(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_feature_sources(spark, source_dir)
    return masked_features(src["stays"], src["lab_results"], src["vital_signs"],
                           src["severity_vars"]).select(*MASKED_COLUMNS)


def feature_payload_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stay's prediction-safe row as a JSON array payload."""
    masked = _masked(spark, source_dir)
    return masked.select(KEY, records_to_json(masked, MASKED_COLUMNS).alias("payload"))


def feature_prompt_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stay's prediction-safe row as CSV text (header line plus data line)."""
    masked = _masked(spark, source_dir)
    return masked.select(KEY, records_to_csv_text(masked, MASKED_COLUMNS).alias("prompt_csv"))


def payload_rows(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed prediction-safe rows parsed from a column of JSON payloads."""
    return records_from_json(payloads, payload_col, MASKED_FEATURES_SCHEMA)


def filter_requests_batch(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Answers every stored filter request against the (written) feature table."""
    table = stay_features(spark, source_dir, output_dir)
    return answer_requests(table, read_source(spark, source_dir, "filter_requests"), [KEY])


def serve_stored_features(table: DataFrame, requests: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Stores a feature table once and answers every request from it with full records.

    All answers read the stored rows, so a stay has the same values in each.
    """
    stored = write_table(table, output_dir or work_folder(table.sparkSession, "served_features"), STAY_FEATURES_SCHEMA)
    return answer_requests(stored, requests, stored.columns).select("requestid", "error", *stored.columns)


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the sources registered as views under their names.
# They restate what the jobs above compute and serve as independent checks.
# The outcome pair is the smallest by (actualicumortality, actualiculos) with
# nulls first, the same choice the job makes.

OUTCOME_CHOICE_SQL = """
SELECT patientunitstayid, actualicumortality, actualiculos FROM (
  SELECT patientunitstayid, actualicumortality, actualiculos,
         row_number() OVER (PARTITION BY patientunitstayid
                            ORDER BY actualicumortality ASC NULLS FIRST,
                                     actualiculos ASC NULLS FIRST) AS rn
  FROM stay_outcomes) WHERE rn = 1
"""

FIRST_DAY_VITALS_SQL = """
WITH v AS (
  SELECT patientunitstayid,
         CASE WHEN isfinite(heartrate) THEN heartrate END AS hr,
         CASE WHEN isfinite(systemicsystolic) THEN systemicsystolic END AS sys,
         CAST(nullif(regexp_extract(temperature, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '')
              AS DOUBLE) AS temp
  FROM vital_signs WHERE observationoffset >= 0 AND observationoffset < 1440)
SELECT patientunitstayid, count(*) AS readings,
  sign(sum(CAST(hr AS DECIMAL(28,6)))) * floor((abs(sum(CAST(hr AS DECIMAL(28,6)))) * 200 + count(hr)) / nullif(2 * count(hr), 0)) / 100.0
    AS heartrate_mean,
  max(hr) AS heartrate_max,
  sign(sum(CAST(sys AS DECIMAL(28,6)))) * floor((abs(sum(CAST(sys AS DECIMAL(28,6)))) * 200 + count(sys)) / nullif(2 * count(sys), 0)) / 100.0
    AS systemicsystolic_mean,
  max(sys) AS systemicsystolic_max,
  sign(sum(CAST(temp AS DECIMAL(28,6)))) * floor((abs(sum(CAST(temp AS DECIMAL(28,6)))) * 200 + count(temp)) / nullif(2 * count(temp), 0)) / 100.0
    AS temperature_mean,
  max(temp) AS temperature_max
FROM v GROUP BY patientunitstayid
"""

LAB_SUMMARY_SQL = """
SELECT patientunitstayid, count(*) AS lab_count,
       coalesce(bool_or(contains(lower(labname), 'wbc')), false) AS has_wbc,
       coalesce(bool_or(contains(lower(labname), 'creatinine')), false) AS has_creatinine,
       coalesce(bool_or(contains(lower(labname), 'lactate')), false) AS has_lactate,
       coalesce(bool_or(contains(lower(labname), 'bilirubin')), false) AS has_bilirubin,
       coalesce(bool_or(contains(lower(labname), 'glucose')), false) AS has_glucose
FROM lab_results GROUP BY patientunitstayid
"""

VITAL_STATS_SQL = """
WITH v AS (
  SELECT patientunitstayid,
         CASE WHEN isfinite(heartrate) THEN heartrate END AS hr,
         CASE WHEN isfinite(systemicsystolic) THEN systemicsystolic END AS sys,
         CAST(nullif(regexp_extract(temperature, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '')
              AS DOUBLE) AS temp
  FROM vital_signs)
SELECT patientunitstayid,
  sign(sum(CAST(hr AS DECIMAL(28,6)))) * floor((abs(sum(CAST(hr AS DECIMAL(28,6)))) * 200 + count(hr)) / nullif(2 * count(hr), 0)) / 100.0
    AS heartrate_mean,
  max(hr) AS heartrate_max,
  sign(sum(CAST(sys AS DECIMAL(28,6)))) * floor((abs(sum(CAST(sys AS DECIMAL(28,6)))) * 200 + count(sys)) / nullif(2 * count(sys), 0)) / 100.0
    AS systemicsystolic_mean,
  max(sys) AS systemicsystolic_max,
  sign(sum(CAST(temp AS DECIMAL(28,6)))) * floor((abs(sum(CAST(temp AS DECIMAL(28,6)))) * 200 + count(temp)) / nullif(2 * count(temp), 0)) / 100.0
    AS temperature_mean,
  max(temp) AS temperature_max
FROM v GROUP BY patientunitstayid
"""

STAY_FEATURES_SQL = f"""
WITH o AS ({OUTCOME_CHOICE_SQL}), l AS ({LAB_SUMMARY_SQL}), v AS ({VITAL_STATS_SQL})
SELECT s.patientunitstayid, s.age, s.gender, s.admissionheight, s.admissionweight,
       o.actualicumortality, o.actualiculos, l.lab_count,
       coalesce(l.has_wbc, false) AS has_wbc, coalesce(l.has_creatinine, false) AS has_creatinine,
       coalesce(l.has_lactate, false) AS has_lactate, coalesce(l.has_bilirubin, false) AS has_bilirubin,
       coalesce(l.has_glucose, false) AS has_glucose,
       v.heartrate_mean, v.heartrate_max, v.systemicsystolic_mean, v.systemicsystolic_max,
       v.temperature_mean, v.temperature_max,
       coalesce(contains(lower(o.actualicumortality), 'expired'), false) AS expired
FROM stays s
LEFT JOIN o ON s.patientunitstayid = o.patientunitstayid
LEFT JOIN l ON s.patientunitstayid = l.patientunitstayid
LEFT JOIN v ON s.patientunitstayid = v.patientunitstayid
"""

MASKED_FEATURES_SQL = f"""
SELECT patientunitstayid, age, gender, admissionheight, admissionweight, lab_count,
       has_wbc, has_creatinine, has_lactate, has_bilirubin, has_glucose,
       heartrate_mean, heartrate_max, systemicsystolic_mean, systemicsystolic_max,
       temperature_mean, temperature_max
FROM ({STAY_FEATURES_SQL})
"""

OUTCOME_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid
    ORDER BY apacheversion ASC NULLS FIRST, actualicumortality ASC NULLS FIRST,
             actualiculos ASC NULLS FIRST, actualhospitalmortality ASC NULLS FIRST,
             predictedicumortality ASC NULLS FIRST, recordedat ASC NULLS FIRST) AS rn
  FROM stay_outcomes) WHERE rn = 1
"""

FEATURES_WITHOUT_OPTIONAL_SOURCES_SQL = f"""
WITH o AS ({OUTCOME_CHOICE_SQL})
SELECT s.patientunitstayid, s.age, s.gender, s.admissionheight, s.admissionweight,
       o.actualicumortality, o.actualiculos, CAST(0 AS BIGINT) AS lab_count,
       false AS has_wbc, false AS has_creatinine, false AS has_lactate, false AS has_bilirubin,
       false AS has_glucose,
       CAST(NULL AS DOUBLE) AS heartrate_mean, CAST(NULL AS DOUBLE) AS heartrate_max,
       CAST(NULL AS DOUBLE) AS systemicsystolic_mean, CAST(NULL AS DOUBLE) AS systemicsystolic_max,
       CAST(NULL AS DOUBLE) AS temperature_mean, CAST(NULL AS DOUBLE) AS temperature_max,
       coalesce(contains(lower(o.actualicumortality), 'expired'), false) AS expired
FROM stays s LEFT JOIN o ON s.patientunitstayid = o.patientunitstayid
"""

COHORT_FEATURES_SQL = f"""
SELECT * FROM ({STAY_FEATURES_SQL})
WHERE patientunitstayid IN (SELECT patientunitstayid FROM prediction_replies)
"""

STAY_LOOKUP_SQL = f"SELECT * FROM ({STAY_FEATURES_SQL}) WHERE patientunitstayid = 100000001"

FILTER_COMPARE_SQL = f"SELECT * FROM ({STAY_FEATURES_SQL}) WHERE age >= 80"

FILTER_CONTAINS_SQL = f"SELECT * FROM ({STAY_FEATURES_SQL}) WHERE regexp_matches(gender, '^M')"

FILTER_IN_SQL = f"SELECT * FROM ({STAY_FEATURES_SQL}) WHERE gender IN ('Male', 'Female')"

FEATURE_HEAD_SQL = f"SELECT * FROM ({STAY_FEATURES_SQL}) ORDER BY patientunitstayid LIMIT 50"

STAY_IDS_SQL = "SELECT DISTINCT patientunitstayid FROM stays"

FEATURE_TABLE_DESCRIBE_SQL = """
SELECT CAST(position AS BIGINT) AS position, "column", type,
       (SELECT count(*) FROM stays) AS row_count
FROM (VALUES (1, 'patientunitstayid', 'bigint'), (2, 'age', 'bigint'), (3, 'gender', 'string'),
  (4, 'admissionheight', 'double'), (5, 'admissionweight', 'double'),
  (6, 'actualicumortality', 'string'), (7, 'actualiculos', 'double'), (8, 'lab_count', 'bigint'),
  (9, 'has_wbc', 'boolean'), (10, 'has_creatinine', 'boolean'), (11, 'has_lactate', 'boolean'),
  (12, 'has_bilirubin', 'boolean'), (13, 'has_glucose', 'boolean'),
  (14, 'heartrate_mean', 'double'), (15, 'heartrate_max', 'double'),
  (16, 'systemicsystolic_mean', 'double'), (17, 'systemicsystolic_max', 'double'),
  (18, 'temperature_mean', 'double'), (19, 'temperature_max', 'double'), (20, 'expired', 'boolean')
) t(position, "column", type)
"""

FLAG_PREVALENCE_SQL = f"""
WITH f AS ({STAY_FEATURES_SQL})
SELECT 'wbc' AS flag, count(*) FILTER (WHERE has_wbc) AS stays_true, count(*) AS stays FROM f
UNION ALL SELECT 'creatinine', count(*) FILTER (WHERE has_creatinine), count(*) FROM f
UNION ALL SELECT 'lactate', count(*) FILTER (WHERE has_lactate), count(*) FROM f
UNION ALL SELECT 'bilirubin', count(*) FILTER (WHERE has_bilirubin), count(*) FROM f
UNION ALL SELECT 'glucose', count(*) FILTER (WHERE has_glucose), count(*) FROM f
"""

FEATURE_NULL_PROFILE_SQL = f"""
WITH f AS ({MASKED_FEATURES_SQL})
SELECT CAST(position AS BIGINT) AS position, "column", nulls FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE patientunitstayid IS NULL) AS patientunitstayid,
    count(*) FILTER (WHERE age IS NULL) AS age,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE admissionheight IS NULL) AS admissionheight,
    count(*) FILTER (WHERE admissionweight IS NULL) AS admissionweight,
    count(*) FILTER (WHERE lab_count IS NULL) AS lab_count,
    count(*) FILTER (WHERE has_wbc IS NULL) AS has_wbc,
    count(*) FILTER (WHERE has_creatinine IS NULL) AS has_creatinine,
    count(*) FILTER (WHERE has_lactate IS NULL) AS has_lactate,
    count(*) FILTER (WHERE has_bilirubin IS NULL) AS has_bilirubin,
    count(*) FILTER (WHERE has_glucose IS NULL) AS has_glucose,
    count(*) FILTER (WHERE heartrate_mean IS NULL) AS heartrate_mean,
    count(*) FILTER (WHERE heartrate_max IS NULL) AS heartrate_max,
    count(*) FILTER (WHERE systemicsystolic_mean IS NULL) AS systemicsystolic_mean,
    count(*) FILTER (WHERE systemicsystolic_max IS NULL) AS systemicsystolic_max,
    count(*) FILTER (WHERE temperature_mean IS NULL) AS temperature_mean,
    count(*) FILTER (WHERE temperature_max IS NULL) AS temperature_max
  FROM f) ON COLUMNS(*) INTO NAME "column" VALUE nulls) u
JOIN (VALUES (1, 'patientunitstayid'), (2, 'age'), (3, 'gender'), (4, 'admissionheight'),
  (5, 'admissionweight'), (6, 'lab_count'), (7, 'has_wbc'), (8, 'has_creatinine'),
  (9, 'has_lactate'), (10, 'has_bilirubin'), (11, 'has_glucose'), (12, 'heartrate_mean'),
  (13, 'heartrate_max'), (14, 'systemicsystolic_mean'), (15, 'systemicsystolic_max'),
  (16, 'temperature_mean'), (17, 'temperature_max')) p(position, name) ON p.name = u."column"
"""
