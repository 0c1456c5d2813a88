"""Jobs that measure the raw feeds before the feature and prediction jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staykit.operators.quality import (
    lab_name_catalog,
    lab_name_stay_estimates,
    lateness_measures,
    orphan_rows,
    redelivery_measures,
)
from staykit.operators.validation import quarantine
from staykit.session import work_folder
from staykit.sources.catalog import read_source, read_sources, source_path
from staykit.sources.schemas import FEATURE_SOURCES, SOURCE_SCHEMAS

# Sources that name a stay, checked for ids missing from the stay table.
STAY_REFERENCING_SOURCES = ("stay_outcomes", "severity_vars", "lab_results", "vital_signs",
                            "case_notes", "prediction_replies")


def orphan_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, rows and ids naming a stay that the feature joins would drop."""
    sources = {n: read_source(spark, source_dir, n) for n in STAY_REFERENCING_SOURCES}
    return orphan_rows(read_source(spark, source_dir, "stays"), sources)


def redelivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identical and later repeated deliveries in the lab and vital feeds."""
    labs = redelivery_measures(read_source(spark, source_dir, "lab_results"), "lab_results", "labid")
    vitals = redelivery_measures(read_source(spark, source_dir, "vital_signs"), "vital_signs",
                                 "vitalperiodicid")
    return labs.unionByName(vitals)


def late_event_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late lab and vital rows reach the extract."""
    labs = lateness_measures(read_source(spark, source_dir, "lab_results"), "lab_results",
                             "labresulttime")
    vitals = lateness_measures(read_source(spark, source_dir, "vital_signs"), "vital_signs",
                               "observationtime")
    return labs.unionByName(vitals)


def lab_name_catalog_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folded lab names with their rows, stays and raw spellings."""
    return lab_name_catalog(read_source(spark, source_dir, "lab_results"))


def lab_name_stay_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct-stay estimates per folded lab name."""
    return lab_name_stay_estimates(read_source(spark, source_dir, "lab_results"))


def source_validation(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Checks the five clinical sources and quarantines rows that break a rule.

    Returns ``(source, rule, rows_checked, violations)``; quarantined rows are
    written under ``<output>/quarantine`` partitioned by source.
    """
    sources = read_sources(spark, source_dir, FEATURE_SOURCES)
    file_schemas = {n: spark.read.parquet(source_path(source_dir, n)).schema for n in FEATURE_SOURCES}
    out = output_dir or work_folder(spark, "source_validation")
    summary = quarantine(spark, sources, file_schemas, SOURCE_SCHEMAS, f"{out}/quarantine")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


# ----------------------------------------------------------- reference SQL

ORPHAN_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS source, count(*) AS orphan_rows,
       count(DISTINCT patientunitstayid) AS orphan_stays
FROM {n} WHERE patientunitstayid IS NOT NULL
  AND patientunitstayid NOT IN (SELECT patientunitstayid FROM stays)"""
    for n in STAY_REFERENCING_SOURCES)


def _redelivery_sql(table: str, id_col: str) -> str:
    return f"""SELECT '{table}' AS source, count(*) AS rows, count(DISTINCT {id_col}) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS identical_extra,
       (SELECT count(*) FROM (SELECT {id_col} FROM {table} GROUP BY {id_col}
                              HAVING count(DISTINCT loadedat) > 1)) AS later_ids
FROM {table}"""


REDELIVERED_ROWS_SQL = (_redelivery_sql("lab_results", "labid") + " UNION ALL "
                        + _redelivery_sql("vital_signs", "vitalperiodicid"))


def _lateness_sql(table: str, event_col: str) -> str:
    return f"""SELECT '{table}' AS source, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loadedat) - epoch_us({event_col}) > 3600000000) AS late_rows,
       CAST(max(floor((epoch_us(loadedat) - epoch_us({event_col})) / 1000000)) AS BIGINT)
         AS max_delay_seconds
FROM {table}"""


LATE_EVENT_ROWS_SQL = (_lateness_sql("lab_results", "labresulttime") + " UNION ALL "
                       + _lateness_sql("vital_signs", "observationtime"))

LAB_NAME_CATALOG_SQL = r"""
SELECT lower(regexp_replace(labname, '^\s+|\s+$', '', 'g')) AS name, count(*) AS rows,
       count(DISTINCT patientunitstayid) AS stays, count(DISTINCT labname) AS spellings
FROM lab_results GROUP BY 1
"""
