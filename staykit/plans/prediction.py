"""Mortality prediction with a caller-supplied text model, for every stay.

    sources → masked feature table (written) → prompt per stay (CSV text)
            → model step (once per stay) → parse reply → join true label → report (written)

Outcome columns are dropped before any prompt is rendered, and the prompt
reads an explicit list of the seventeen masked columns, so no label can
reach the model. The true label travels in its own column, joined after the
model step. The report is written before it is returned, so the model is
called once per stay however the result is used afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.replies import UNKNOWN
from staykit.operators.dedup import latest_per_group
from staykit.operators.inference import ModelStep, run_step
from staykit.operators.scoring import parse_replies, stay_labels
from staykit.plans.features import masked_features
from staykit.session import work_folder
from staykit.sources.catalog import read_sources
from staykit.sources.payloads import records_to_csv_text
from staykit.sources.schemas import FEATURE_SOURCES, KEY, MASKED_COLUMNS

# The instruction placed before each stay's CSV record.
PREDICTION_INSTRUCTION = (
    "You are given one ICU stay as a CSV header line and one data line. Predict whether the "
    "patient dies in the ICU. Answer with one JSON object with the fields patient_id, "
    "prediction (EXPIRED or SURVIVED) and key_factors (a list of short strings)."
)

REPORT_COLUMNS = (KEY, "prompt", "reply", "parsed", "predicted", "key_factors", "actual", "correct")

TextModel = Callable[[str], str]


def prompt_model(model: TextModel) -> Callable[[str, object, object], str]:
    """Adapts a prompt-to-reply function to the step calling convention."""
    def call(prompt, mission, params):
        return model(prompt)
    return call


def prediction_prompts(masked: DataFrame, instruction: str = PREDICTION_INSTRUCTION,
                       key: str = KEY) -> DataFrame:
    """``(key, prompt)``: the instruction, a blank line, then the stay's CSV record."""
    record = records_to_csv_text(masked, MASKED_COLUMNS)
    return masked.select(key, F.concat(F.lit(instruction + "\n\n"), record).alias("prompt"))


def predict_and_score(prompts: DataFrame, labels: DataFrame, model: TextModel,
                      key: str = KEY, min_partitions: int | None = None) -> DataFrame:
    """Calls the model per prompt, parses each reply and scores it against the label."""
    step = ModelStep(name="reply", input_col="prompt", model=prompt_model(model))
    replied = run_step(prompts.select(key, "prompt"), step, min_partitions=min_partitions)
    parsed = parse_replies(replied, "reply")
    joined = parsed.join(labels.select(key, F.col("label").alias("__label")), key, "left")
    actual = F.coalesce(F.col("__label"), F.lit(UNKNOWN))
    return joined.select(key, "prompt", "reply", "parsed", "predicted", "key_factors",
                         actual.alias("actual"), (F.col("predicted") == actual).alias("correct"))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Writes a report once and returns it read back, so models are not called again."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def outcome_prediction(spark: SparkSession, source_dir: str, model: TextModel,
                       output_dir: str | None = None,
                       instruction: str = PREDICTION_INSTRUCTION) -> DataFrame:
    """Predicts ICU mortality for every stay and writes the scored report."""
    src = read_sources(spark, source_dir, FEATURE_SOURCES)
    out = output_dir or work_folder(spark, "outcome_prediction")
    masked = write_report(masked_features(src["stays"], src["lab_results"], src["vital_signs"],
                                          src["severity_vars"]), f"{out}/masked_features")
    labels = stay_labels(src["stays"], src["stay_outcomes"])
    report = predict_and_score(prediction_prompts(masked, instruction), labels, model)
    return write_report(report, f"{out}/report").select(*REPORT_COLUMNS)


def backfill_predictions(prompts: DataFrame, replies: DataFrame, labels: DataFrame,
                         model: Callable[[str, str | None, Mapping[str, Any]], str], output_dir: str,
                         most_calls: int = 3, concurrency: int | None = None, key: str = KEY) -> DataFrame:
    """Completes the mortality report, calling the model only for stays without a usable reply.

    A reply is usable if it holds a prediction. Of a stay's stored ones the latest
    counts. Other stays are asked until a reply is usable, at most ``most_calls``
    times; the model finds the number of the call in its settings as ``call``. A
    failed call is an unusable reply. Each round of calls is written before the
    next, so no call is made twice.
    """
    usable = F.col("predicted") != UNKNOWN
    found = parse_replies(replies).where(usable)
    stored = write_report(latest_per_group(found, [key], ["repliedat", "replyid"],
                                           [key, "repliedat", "replyid", "reply", "predicted", "key_factors"]),
                          f"{output_dir}/stored")

    def rows(df: DataFrame, origin: str, calls: int) -> DataFrame:
        return df.select(key, F.lit(origin).alias("origin"), F.lit(calls).cast("long").alias("calls"),
                         "reply", "predicted", "key_factors")

    report = rows(stored.join(prompts.select(key), key, "left_semi"), "stored", 0)
    waiting = prompts.select(key, "prompt").join(stored.select(key), key, "left_anti")
    for call in range(1, most_calls + 1):
        step = ModelStep("reply", "prompt", model, params={"call": call})
        asked = parse_replies(write_report(run_step(waiting, step, min_partitions=concurrency),
                                           f"{output_dir}/call-{call}"))
        report = report.unionByName(rows(asked.where(usable), "asked", call))
        waiting = asked.where(~usable).select(key, "prompt")
    none = {"reply": F.lit(None).cast("string"), "predicted": F.lit(UNKNOWN),
            "key_factors": F.array().cast("array<string>")}
    report = report.unionByName(rows(waiting.withColumns(none), "failed", most_calls))
    scored = report.join(labels.select(key, F.col("label").alias("actual")), key, "left").withColumn(
        "actual", F.coalesce("actual", F.lit(UNKNOWN)))
    return write_report(scored.withColumn("correct", F.col("predicted") == F.col("actual")), f"{output_dir}/report")


def prediction_backfill(spark: SparkSession, source_dir: str,
                        model: Callable[[str, str | None, Mapping[str, Any]], str],
                        output_dir: str | None = None, concurrency: int | None = None) -> DataFrame:
    """The mortality report of every stay, from stored replies and new calls for the rest."""
    src = read_sources(spark, source_dir, (*FEATURE_SOURCES, "prediction_replies"))
    out = output_dir or work_folder(spark, "prediction_backfill")
    masked = masked_features(src["stays"], src["lab_results"], src["vital_signs"], src["severity_vars"])
    prompts = write_report(prediction_prompts(masked), f"{out}/prompts")
    return backfill_predictions(prompts, src["prediction_replies"], stay_labels(src["stays"], src["stay_outcomes"]),
                                model, out, concurrency=concurrency)
