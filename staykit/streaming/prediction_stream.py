"""Predicting mortality for stays as they arrive, calling the model once per stay.

Event summaries and labels come from static tables, summarised anew at every
start, so stays that arrive after a restart get the events of that time.
Each micro-batch of new stays is joined with them, masked, rendered to
prompts and sent to the model inside ``foreachBatch``. Before calling, the
batch is anti-joined with the stays already in the report, so a batch
replayed after a stop, or a stay delivered twice, never reaches the model
again; the report is appended only after the calls finish, and Spark's
commit protocol publishes a write whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staykit.functions.replies import EXPIRED, SURVIVED
from staykit.functions.text import keyword_flag
from staykit.operators.events import lab_state, vital_state
from staykit.plans.features import assemble_features, outcome_choice
from staykit.plans.prediction import PREDICTION_INSTRUCTION, REPORT_COLUMNS, prediction_prompts, \
    predict_and_score
from staykit.plans.upsert import written_once
from staykit.sources.catalog import path_exists
from staykit.sources.schemas import KEY, MASKED_COLUMNS, STAY_COLUMNS


def run_prediction_stream(spark: SparkSession, stays_stream: DataFrame, outcomes: DataFrame,
                          labs: DataFrame, vitals: DataFrame,
                          model: Callable[[str], str], report_path: str, checkpoint_path: str,
                          available_now: bool = True,
                          instruction: str = PREDICTION_INSTRUCTION, key: str = KEY) -> StreamingQuery:
    """Starts the stream appending report rows for newly arrived stays."""
    lab_summary = written_once(lab_state(labs, key), "lab_state")
    vital_summary = written_once(vital_state(vitals, key), "vital_state")
    says_death = written_once(outcome_choice(outcomes, key).select(
        key, keyword_flag(F.col("actualicumortality"), "expired").alias("__death")), "outcome_flags")

    def predict(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = batch.select(*STAY_COLUMNS).dropDuplicates([key])
        if path_exists(session, f"{report_path}/_SUCCESS"):
            arrived = arrived.join(session.read.parquet(report_path).select(key), key, "left_anti")
        arrived = written_once(arrived, "arrived_stays")
        labels = arrived.select(key).join(says_death, key, "left").select(
            key, F.when(F.col("__death"), F.lit(EXPIRED)).otherwise(F.lit(SURVIVED)).alias("label"))
        lab_rows, vital_rows = (s.join(arrived.select(key), key, "left_semi") for s in (lab_summary, vital_summary))
        masked = assemble_features(arrived, None, lab_rows, vital_rows, key=key).select(*MASKED_COLUMNS)
        report = predict_and_score(prediction_prompts(masked, instruction, key), labels, model, key)
        report.select(*REPORT_COLUMNS).write.mode("append").parquet(report_path)

    writer = (stays_stream.writeStream.foreachBatch(predict)
              .option("checkpointLocation", f"{checkpoint_path}/query"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_predictions(spark: SparkSession, stays_stream: DataFrame, outcomes: DataFrame,
                       labs: DataFrame, vitals: DataFrame, model: Callable[[str], str],
                       report_path: str, checkpoint_path: str) -> DataFrame:
    """Predicts every stay available on the stream, then returns the report."""
    run_prediction_stream(spark, stays_stream, outcomes, labs, vitals, model,
                          report_path, checkpoint_path).awaitTermination()
    return spark.read.parquet(report_path).select(*REPORT_COLUMNS)
