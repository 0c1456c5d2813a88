"""Scoring model replies as they arrive.

The reply stream is joined with the stays' true labels (a static table,
written anew at every start, so that each micro-batch reads a small table and
replies after a restart meet the outcomes of that time) and written with the file sink, whose commit log
makes each reply appear exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staykit.operators.scoring import score_replies, stay_labels
from staykit.plans.upsert import written_once


def run_scoring_stream(spark: SparkSession, replies_stream: DataFrame, stays: DataFrame,
                       outcomes: DataFrame, output_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    """Starts the stream appending scored replies to ``output_path``."""
    labels = written_once(stay_labels(stays, outcomes), "stay_labels")
    scored = score_replies(replies_stream, labels)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_path}/query")
              .option("path", output_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_scores(spark: SparkSession, replies_stream: DataFrame, stays: DataFrame,
                  outcomes: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Scores everything available, then returns the written report."""
    run_scoring_stream(spark, replies_stream, stays, outcomes, output_path,
                       checkpoint_path).awaitTermination()
    return spark.read.parquet(output_path)
