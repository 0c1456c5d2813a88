"""Jobs that score stored model replies and summarise model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.replies import UNKNOWN
from staykit.operators import model_audit
from staykit.operators.calibration import calibrate, severity_scores
from staykit.operators.intervals import accuracy_intervals
from staykit.operators.lab_context import known_lab_values
from staykit.operators.scoring import (
    accuracy_by_model,
    confusion_by_model,
    key_factor_counts,
    label_ids,
    latest_replies,
    outcome_conflicts,
    parse_rate_by_model,
    parse_replies,
    score_replies,
    stay_labels,
)
from staykit.session import work_folder
from staykit.sources.catalog import read_source
from staykit.sources.schemas import KEY


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_labels(read_source(spark, source_dir, "stays"),
                       read_source(spark, source_dir, "stay_outcomes"))


def prediction_scoring(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Scores every stored reply against its stay's true label and writes the report."""
    scored = score_replies(read_source(spark, source_dir, "prediction_replies"),
                           _labels(spark, source_dir))
    out = output_dir or work_folder(spark, "prediction_scoring")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latest_reply_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reply that counts for each (stay, model)."""
    return latest_replies(read_source(spark, source_dir, "prediction_replies"))


def _scored_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_replies(latest_reply_rows(spark, source_dir), _labels(spark, source_dir))


def prediction_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-model accuracy over latest replies, leaving out unknown outcomes."""
    return accuracy_by_model(_scored_latest(spark, source_dir))


def model_accuracy_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's accuracy, and any two models' difference, with a 95% bootstrap interval.

    Stays whose outcome rows disagree on death are left out, as either answer could count as right.
    """
    conflicts = outcome_conflicts(read_source(spark, source_dir, "stay_outcomes"))
    scored = _scored_latest(spark, source_dir).where(F.col("actual") != UNKNOWN)
    return accuracy_intervals(scored.join(conflicts, KEY, "left_anti"))


def calibrated_death_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stay's predicted ICU mortality as a calibrated probability of death."""
    stays = read_source(spark, source_dir, "stays").select(KEY)
    return calibrate(severity_scores(read_source(spark, source_dir, "stay_outcomes")).join(stays, KEY, "left_semi"))


def hospital_mortality_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hospital's ICU deaths against the number that severity scores predict."""
    return model_audit.hospital_mortality_ratios(read_source(spark, source_dir, "stays"),
                                                 read_source(spark, source_dir, "stay_outcomes"))


HOSPITAL_MORTALITY_RATIOS_SQL = """
WITH scored AS (
  SELECT s.hospitalid, o.predictedicumortality AS score, lower(o.actualicumortality) LIKE '%expired%' AS died
  FROM stays s LEFT JOIN stay_outcomes o ON o.patientunitstayid = s.patientunitstayid
   AND o.actualicumortality IS NOT NULL AND o.predictedicumortality BETWEEN 0 AND 1
  QUALIFY row_number() OVER (PARTITION BY s.patientunitstayid ORDER BY o.recordedat DESC, score DESC, died DESC) = 1)
SELECT hospitalid, count(score) AS stays, count(*) FILTER (died) AS deaths, coalesce(sum(score), 0) AS expected,
       count(*) FILTER (died) / nullif(coalesce(sum(score), 0), 0) AS ratio
FROM scored GROUP BY hospitalid
"""

REPLY_LAB_CONTEXT_SQL = """
WITH known AS (
  SELECT r.replyid, l.labid, max_by({'name': lower(l.labname), 'result': l.labresult, 'at': l.labresulttime}, l.loadedat) AS row
  FROM prediction_replies r JOIN lab_results l
    ON l.patientunitstayid = r.patientunitstayid AND l.loadedat <= r.repliedat
  GROUP BY ALL),
tests AS (SELECT unnest(['wbc', 'creatinine', 'lactate', 'bilirubin', 'glucose']) AS test),
latest AS (
  SELECT replyid, test, row.result AS value, row.at AS drawn_at FROM known JOIN tests ON contains(row.name, test)
  WHERE isfinite(row.result)
  QUALIFY row_number() OVER (PARTITION BY replyid, test ORDER BY row.at DESC, labid DESC) = 1)
SELECT r.replyid, t.test, r.patientunitstayid, l.value, l.drawn_at
FROM prediction_replies r CROSS JOIN tests t LEFT JOIN latest l ON l.replyid = r.replyid AND l.test = t.test
"""


def reply_lab_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beside every model reply, the critical lab values that were known when it was given."""
    return known_lab_values(read_source(spark, source_dir, "prediction_replies"),
                            read_source(spark, source_dir, "lab_results"), "replyid", "repliedat")


def prediction_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-model confusion counts over latest replies."""
    return confusion_by_model(_scored_latest(spark, source_dir))


def reply_parse_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-model share of replies holding a parseable prediction object."""
    return parse_rate_by_model(parse_replies(read_source(spark, source_dir, "prediction_replies")))


def key_factor_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each model cites each key factor, by predicted outcome."""
    return key_factor_counts(parse_replies(read_source(spark, source_dir, "prediction_replies")))


def outcome_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """True labels of every id named by replies or outcome rows."""
    replies = read_source(spark, source_dir, "prediction_replies").select(KEY)
    outcomes = read_source(spark, source_dir, "stay_outcomes")
    return label_ids(replies.unionByName(outcomes.select(KEY)), _labels(spark, source_dir))


def outcome_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays whose repeated outcome rows disagree on death."""
    return outcome_conflicts(read_source(spark, source_dir, "stay_outcomes"))


def models_against_severity_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model, how well it ranks deaths above survivors, beside the severity score."""
    return model_audit.models_against_severity_score(*(
        read_source(spark, source_dir, n) for n in ("prediction_replies", "stays", "stay_outcomes")))


def unsupported_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replies that give a lab test as a reason although the stay has no such result."""
    return model_audit.unsupported_factors(read_source(spark, source_dir, "prediction_replies"),
                                           read_source(spark, source_dir, "lab_results"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements. Reply parsing is restated with DuckDB's JSON reader plus
# an explicit trailing-comma check, since that reader accepts trailing commas.

STAY_LABELS_SQL = """
SELECT s.patientunitstayid,
       CASE WHEN coalesce(contains(lower(o.actualicumortality), 'expired'), false)
            THEN 'EXPIRED' ELSE 'SURVIVED' END AS label
FROM (SELECT DISTINCT patientunitstayid FROM stays) s
LEFT JOIN (
  SELECT patientunitstayid, actualicumortality FROM (
    SELECT patientunitstayid, actualicumortality,
           row_number() OVER (PARTITION BY patientunitstayid
                              ORDER BY actualicumortality ASC NULLS FIRST,
                                       actualiculos ASC NULLS FIRST) AS rn
    FROM stay_outcomes) WHERE rn = 1) o
ON s.patientunitstayid = o.patientunitstayid
"""

OUTCOME_LABELS_SQL = f"""
SELECT i.patientunitstayid, coalesce(l.label, 'UNKNOWN') AS label
FROM (SELECT patientunitstayid FROM prediction_replies
      UNION SELECT patientunitstayid FROM stay_outcomes) i
LEFT JOIN ({STAY_LABELS_SQL}) l ON i.patientunitstayid = l.patientunitstayid
"""

LATEST_REPLIES_SQL = """
SELECT patientunitstayid, model, replyid, attempt, repliedat, reply FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid, model
                               ORDER BY attempt DESC, repliedat DESC, replyid DESC) AS rn
  FROM prediction_replies) WHERE rn = 1
"""

OUTCOME_CONFLICTS_SQL = """
SELECT patientunitstayid, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(contains(lower(actualicumortality), 'expired'), false))
         AS expired_rows
FROM stay_outcomes GROUP BY patientunitstayid
HAVING expired_rows > 0 AND expired_rows < rows
"""
