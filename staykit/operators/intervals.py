"""Bootstrap intervals of model accuracy and of differences between models.

Drawing a cohort's stays anew, with replacement, only changes how many stays of each
kind are drawn: those one model has right, those only the other has right, and the rest.
These numbers follow a multinomial distribution. So one pass over the scored stays counts
the kinds, and the draws need just these counts, however many stays there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.sources.schemas import KEY

DRAWS = 20_000


def _interval(draws: int, level: float):
    @F.pandas_udf("low double, high double")
    def interval(model: pd.Series, other: pd.Series, stays: pd.Series, gains: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for name, rival, n, up, down in zip(model, other, stays, gains, losses):
            random = np.random.default_rng(zlib.crc32(f"{name}\n{rival}".encode()))  # reruns draw alike
            drawn = random.multinomial(n, [up / n, down / n, max(0.0, 1 - up / n - down / n)], draws)
            rows.append(np.percentile((drawn[:, 0] - drawn[:, 1]) / n, [50 - 50 * level, 50 + 50 * level]))
        return pd.DataFrame(np.array(rows).reshape(-1, 2), columns=["low", "high"])

    return interval


def accuracy_intervals(scored: DataFrame, level: float = 0.95, draws: int = DRAWS, key: str = KEY) -> DataFrame:
    """``model, other_model, stays, estimate, low, high`` from ``key, model, correct``, one row per stay and model.

    With a null ``other_model``, ``estimate`` is the model's accuracy. Otherwise it is the
    accuracy of ``model`` less that of ``other_model`` on the stays that both scored; ``model``
    is the name that sorts first. A null ``correct`` counts as wrong.
    """
    right = scored.select(key, "model", F.coalesce("correct", F.lit(False)).cast("int").alias("right"))
    rival = right.select(key, F.col("model").alias("other_model"), F.col("right").alias("other_right"))
    alone = right.select("model", F.lit(None).cast("string").alias("other_model"), "right", F.lit(0).alias("other_right"))
    both = right.join(rival, key).where("model < other_model").drop(key)
    counts = alone.unionByName(both).groupBy("model", "other_model").agg(
        F.count("*").alias("stays"), F.count_if(F.col("right") > F.col("other_right")).alias("gains"),
        F.count_if(F.col("right") < F.col("other_right")).alias("losses"))
    drawn = _interval(draws, level)("model", "other_model", "stays", "gains", "losses")
    return counts.withColumn("drawn", drawn).select(
        "model", "other_model", "stays", ((F.col("gains") - F.col("losses")) / F.col("stays")).alias("estimate"),
        "drawn.low", "drawn.high")
