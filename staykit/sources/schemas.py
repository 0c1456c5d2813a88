"""Declared schemas of the ICU-stay sources and of the tables built from them.

Every source is read with one of these schemas, never with inference, so a
file whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "patientunitstayid"


_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "stays": _schema(
        "patientunitstayid BIGINT, uniquepid STRING, hospitalid BIGINT, unittype STRING, "
        "unitadmittime TIMESTAMP, unitdischargeoffset BIGINT, age BIGINT, gender STRING, "
        "admissionheight DOUBLE, admissionweight DOUBLE"
    ),
    "stay_outcomes": _schema(
        "patientunitstayid BIGINT, apacheversion STRING, actualicumortality STRING, "
        "actualiculos DOUBLE, actualhospitalmortality STRING, predictedicumortality DOUBLE, "
        "recordedat TIMESTAMP"
    ),
    "severity_vars": _schema(
        "patientunitstayid BIGINT, intubated BIGINT, vent BIGINT, dialysis BIGINT, eyes BIGINT, "
        "motor BIGINT, verbal BIGINT, urine DOUBLE, wbc DOUBLE, temperature DOUBLE, "
        "heartrate DOUBLE, meanbp DOUBLE, creatinine DOUBLE, glucose DOUBLE, bilirubin DOUBLE"
    ),
    "lab_results": _schema(
        "labid BIGINT, patientunitstayid BIGINT, labresultoffset BIGINT, labresulttime TIMESTAMP, "
        "loadedat TIMESTAMP, labtypeid BIGINT, labname STRING, labresult DOUBLE, "
        "labresulttext STRING, labmeasurenamesystem STRING"
    ),
    "vital_signs": _schema(
        "vitalperiodicid BIGINT, patientunitstayid BIGINT, observationoffset BIGINT, "
        "observationtime TIMESTAMP, loadedat TIMESTAMP, heartrate DOUBLE, systemicsystolic DOUBLE, "
        "systemicdiastolic DOUBLE, respiration DOUBLE, sao2 DOUBLE, temperature STRING"
    ),
    "case_notes": _schema(
        "noteid BIGINT, patientunitstayid BIGINT, notetype STRING, notedat TIMESTAMP, notetext STRING"
    ),
    "content_topics": _schema(
        "topicid BIGINT, locale STRING, requestedat TIMESTAMP, topictext STRING"
    ),
    "prediction_replies": _schema(
        "replyid BIGINT, patientunitstayid BIGINT, model STRING, attempt BIGINT, "
        "repliedat TIMESTAMP, reply STRING"
    ),
    "filter_requests": _schema(
        "requestid BIGINT, columnname STRING, operator STRING, value STRING"
    ),
}

# The five sources the feature table is built from, in the order they are checked.
FEATURE_SOURCES = ("stays", "stay_outcomes", "severity_vars", "lab_results", "vital_signs")

# Columns the feature table copies from the entity table.
STAY_COLUMNS = ("patientunitstayid", "age", "gender", "admissionheight", "admissionweight")

# Outcome columns: present in the feature table, removed before any prompt is rendered.
OUTCOME_COLUMNS = ("actualicumortality", "actualiculos", "expired")

# Lab tests whose presence becomes a has_<keyword> flag.
CRITICAL_LABS = ("wbc", "creatinine", "lactate", "bilirubin", "glucose")

# Vital-sign measures summarised as <measure>_mean and <measure>_max.
VITAL_MEASURES = ("heartrate", "systemicsystolic", "temperature")

STAY_FEATURES_SCHEMA = _schema(
    "patientunitstayid BIGINT, age BIGINT, gender STRING, admissionheight DOUBLE, "
    "admissionweight DOUBLE, actualicumortality STRING, actualiculos DOUBLE, lab_count BIGINT, "
    "has_wbc BOOLEAN, has_creatinine BOOLEAN, has_lactate BOOLEAN, has_bilirubin BOOLEAN, "
    "has_glucose BOOLEAN, heartrate_mean DOUBLE, heartrate_max DOUBLE, "
    "systemicsystolic_mean DOUBLE, systemicsystolic_max DOUBLE, temperature_mean DOUBLE, "
    "temperature_max DOUBLE, expired BOOLEAN"
)

MASKED_FEATURES_SCHEMA = T.StructType(
    [f for f in STAY_FEATURES_SCHEMA.fields if f.name not in OUTCOME_COLUMNS]
)

FEATURE_COLUMNS = tuple(STAY_FEATURES_SCHEMA.fieldNames())
MASKED_COLUMNS = tuple(MASKED_FEATURES_SCHEMA.fieldNames())

# Parsed form of a model's prediction object; patient_id accepts quoted or bare ids.
PREDICTION_SCHEMA = _schema("patient_id STRING, prediction STRING, key_factors ARRAY<STRING>")
