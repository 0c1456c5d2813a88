"""Percentiles of vital measures from mergeable sketches.

A KLL sketch keeps a small weighted sample of a stay's values, of a size that does
not grow with them. Sketches of parts merge into the sketch of the whole, so a task, a
later delivery or a stream adds its readings without seeing the earlier ones again.
With 1,024 items the rank of an estimate is off by about a third of a percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.numeric import measure_value
from staykit.sources.schemas import KEY, VITAL_MEASURES

SKETCH_ITEMS = 1024


def percentile_state(vitals: DataFrame, key: str = KEY, measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Per stay, each measure's exact value count and sketch; works on tables and on streams."""
    types = {f.name: f.dataType for f in vitals.schema.fields}
    values = vitals.select(key, *[measure_value(F.col(m), types[m]).alias(m) for m in measures])
    return values.groupBy(key).agg(*[c for m in measures for c in (
        F.count(m).alias(f"{m}_n"), F.kll_sketch_agg_double(m, SKETCH_ITEMS).alias(f"{m}_sketch"))])


def merge_percentile_state(states: DataFrame, key: str = KEY, measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Combines several states of the same stay (from a union) into one."""
    return states.groupBy(key).agg(*[c for m in measures for c in (
        F.sum(f"{m}_n").alias(f"{m}_n"), F.kll_merge_agg_double(f"{m}_sketch", SKETCH_ITEMS).alias(f"{m}_sketch"))])


def finish_percentiles(state: DataFrame, key: str = KEY, measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """``key, measure, value_count, median, p95``; both estimates are null without values."""
    def one(m: str) -> Column:
        filled = F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sketch"))
        return F.struct(F.lit(m).alias("measure"), F.col(f"{m}_n").alias("value_count"),
                        F.kll_sketch_get_quantile_double(filled, F.lit(0.5)).alias("median"),
                        F.kll_sketch_get_quantile_double(filled, F.lit(0.95)).alias("p95"))

    return state.select(key, F.inline(F.array(*map(one, measures))))
