"""Vital percentiles kept current while monitor readings stream in.

Spark's state store holds one sketch for each stay and measure. A micro-batch merges
its readings into the sketches of the stays it touches and writes their new
percentiles as one change folder. A batch that runs again after a stop replaces its
own folder, so no reading counts twice. A stay's latest change is its current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staykit.operators.dedup import latest_per_group
from staykit.operators.percentiles import finish_percentiles, percentile_state
from staykit.sources.schemas import KEY


def run_percentile_stream(vitals_stream: DataFrame, output_path: str, checkpoint_path: str,
                          available_now: bool = True, key: str = KEY) -> StreamingQuery:
    """Starts the stream; with ``available_now`` it stops after what has arrived."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish_percentiles(batch, key).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (percentile_state(vitals_stream, key).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_percentiles(spark: SparkSession, output_path: str, key: str = KEY) -> DataFrame:
    """The percentiles of all readings streamed so far, one row for each stay and measure."""
    return latest_per_group(spark.read.parquet(output_path), [key, "measure"], ["batch_id"]).drop("batch_id")


def stream_percentiles(spark: SparkSession, vitals_stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Runs the stream over everything available and returns the percentiles."""
    run_percentile_stream(vitals_stream, output_path, checkpoint_path).awaitTermination()
    return current_percentiles(spark, output_path)
