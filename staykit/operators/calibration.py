"""Calibrated probabilities: an isotonic fit of outcomes to scores, over ranges of scores.

The fit pools neighbouring scores whose death shares would fall. Ranges of scores pool
theirs side by side, which leaves few blocks, and a last pass pools these. Pooling first
within ranges does not change the result. Shares are compared as fractions of whole
numbers, so the result does not depend on how the scores are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.text import contains_keyword
from staykit.operators.asof import largest_so_far
from staykit.sources.schemas import KEY

BLOCK = "score double, n long, deaths long"


def _pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pools sorted scores until the death share rises from block to block."""
    blocks: list[tuple[float, int, int]] = []
    for batch in batches:
        for score, n, deaths in zip(*(batch.column(c).to_pylist() for c in ("score", "n", "deaths"))):
            while blocks and blocks[-1][2] * n >= deaths * blocks[-1][1]:
                score, more, died = blocks.pop()
                n, deaths = n + more, deaths + died
            blocks.append((score, n, deaths))
    if blocks:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["score", "n", "deaths"])


def severity_scores(outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """``key, score, died``: each stay's latest predicted ICU mortality from 0 to 1, with that row's outcome.

    Ties go to the higher prediction, then to a row saying death, then to a known outcome.
    """
    died = contains_keyword(F.col("actualicumortality"), "expired")
    latest = F.max(F.struct("recordedat", F.col("predictedicumortality").alias("score"),
                            F.coalesce(died, F.lit(False)).alias("says_death"), died.isNotNull().alias("known")))
    picked = outcomes.where("predictedicumortality between 0 and 1").groupBy(key).agg(latest.alias("row"))
    return picked.select(key, "row.score", F.when(F.col("row.known"), F.col("row.says_death")).alias("died"))


def calibrate(scores: DataFrame) -> DataFrame:
    """``scores`` (with ``score`` and ``died``) and a ``probability`` that never falls as the score rises.

    Rows with null ``died`` are not fitted and get the probability of the next lower
    fitted score, or of the lowest one. Without fitted rows it is null.
    """
    counts = (scores.where("died is not null").groupBy((F.col("score") + 0.0).alias("score"))
              .agg(F.count("*").alias("n"), F.count_if("died").alias("deaths")))
    pooled = counts.repartitionByRange("score").sortWithinPartitions("score").mapInArrow(_pool, BLOCK)
    blocks = pooled.repartition(1).sortWithinPartitions("score").mapInArrow(_pool, BLOCK)
    steps = blocks.select(F.lit(0).alias("line"), "score", (F.col("deaths") / F.col("n")).alias("probability"))
    placed = largest_so_far(steps, scores.withColumn("line", F.lit(0)), ["line"], "score", "probability")
    lowest = steps.groupBy("line").agg(F.min("probability").alias("lowest"))
    return placed.join(lowest, "line", "left").select(*scores.columns, F.coalesce("probability", "lowest").alias("probability"))
