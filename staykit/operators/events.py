"""Per-stay summaries of the event feeds (lab results and vital signs).

Each summary is written as a mergeable *state* (counts, flags, exact sums,
maxima) and a *finish* step that turns state into feature columns. The batch
job aggregates once; the incremental and streaming jobs add new state to
stored state by the same rules, so all three give identical features.

Every aggregation is a single ``groupBy`` on the stay key with partial
(map-side) aggregation, so one stay holding a large share of the rows adds
one row per task to the shuffle, not its whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.numeric import exact_term, huge_term, measure_value, rounded_mean
from staykit.functions.text import contains_keyword
from staykit.sources.schemas import CRITICAL_LABS, KEY, VITAL_MEASURES

SUM_TYPE = T.DecimalType(38, 6)


def _sum_col(m: str) -> str:
    return f"{m}__sum"


def _huge_col(m: str) -> str:
    return f"{m}__huge"


def _n_col(m: str) -> str:
    return f"{m}__n"


# The state columns behind the means, with their types.
SUM_COLUMNS = {c: t for m in VITAL_MEASURES for c, t in (
    (_sum_col(m), SUM_TYPE), (_huge_col(m), T.DoubleType()), (_n_col(m), T.LongType()))}


# ---------------------------------------------------------------- lab results

def lab_state(labs: DataFrame, key: str = KEY, name_col: str = "labname",
              keywords: Sequence[str] = CRITICAL_LABS) -> DataFrame:
    """Row count and keyword presence per stay, in one pass over the lab feed.

    ``lab_count`` counts every row, repeats and null names included.
    ``has_<k>`` is true when some lower-cased name contains ``k``; null names
    never match and a stay whose names are all null gets false.
    """
    name = F.col(name_col)
    return labs.groupBy(key).agg(
        F.count(F.lit(1)).alias("lab_count"),
        *[F.coalesce(F.bool_or(contains_keyword(name, k)), F.lit(False)).alias(f"has_{k}")
          for k in keywords],
    )


def merge_lab_state(states: DataFrame, key: str = KEY,
                    keywords: Sequence[str] = CRITICAL_LABS) -> DataFrame:
    """Combines several lab states of the same stay (from a union) into one."""
    return states.groupBy(key).agg(
        F.sum("lab_count").cast("long").alias("lab_count"),
        *[F.bool_or(f"has_{k}").alias(f"has_{k}") for k in keywords],
    )


# ---------------------------------------------------------------- vital signs

def vital_state(vitals: DataFrame, key: str = KEY,
                measures: Sequence[str] = VITAL_MEASURES, count_rows: bool = False) -> DataFrame:
    """Exact sum, value count and maximum of each measure per stay.

    Measures missing from the feed are skipped. Text measures count only when
    they are plain decimal numbers; NaN and infinity never count. With
    ``count_rows`` a ``readings`` column counts every row of the stay.
    """
    types = {f.name: f.dataType for f in vitals.schema.fields}
    present = [m for m in measures if m in types]
    values = vitals.select(F.col(key), *[measure_value(F.col(m), types[m]).alias(m)
                                         for m in present])
    aggs: list[Column] = [F.count(F.lit(1)).alias("readings")] if count_rows else []
    for m in present:
        aggs += measure_state(m, F.col(m))
    return values.groupBy(key).agg(*aggs)


def measure_state(m: str, value: Column) -> list[Column]:
    """Aggregates of a measure's finite values: exact sum, sum of huge ones, count and maximum."""
    return [F.sum(exact_term(value)).cast(SUM_TYPE).alias(_sum_col(m)),
            F.sum(huge_term(value)).alias(_huge_col(m)),
            F.count(value).alias(_n_col(m)),
            F.max(value).alias(f"{m}_max")]


def merge_vital_state(states: DataFrame, key: str = KEY,
                      measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Combines several vital states of the same stay (from a union) into one."""
    aggs: list[Column] = []
    for m in measures:
        aggs += [F.sum(_sum_col(m)).cast(SUM_TYPE).alias(_sum_col(m)),
                 F.sum(_huge_col(m)).alias(_huge_col(m)),
                 F.sum(_n_col(m)).cast("long").alias(_n_col(m)),
                 F.max(f"{m}_max").alias(f"{m}_max")]
    return states.groupBy(key).agg(*aggs)


def measure_mean(m: str) -> Column:
    """A measure's mean from its state columns."""
    return rounded_mean(F.col(_sum_col(m)), F.col(_n_col(m)), huge=F.col(_huge_col(m)))


def finish_vital_state(state: DataFrame, key: str = KEY,
                       measures: Sequence[str] = VITAL_MEASURES,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Mean (rounded half up to 2 places) and maximum of each measure per stay.

    A measure absent from the state gives null columns of type double.
    Columns named in ``keep`` are carried after the key.
    """
    cols: list[Column] = [F.col(key), *[F.col(c) for c in keep]]
    for m in measures:
        if _sum_col(m) in state.columns:
            cols += [measure_mean(m).alias(f"{m}_mean"),
                     F.col(f"{m}_max").cast("double").alias(f"{m}_max")]
        else:
            cols += [F.lit(None).cast("double").alias(f"{m}_mean"),
                     F.lit(None).cast("double").alias(f"{m}_max")]
    return state.select(*cols)


def vital_stats(vitals: DataFrame, key: str = KEY,
                measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Per-stay mean and maximum of each measure, straight from the feed."""
    return finish_vital_state(vital_state(vitals, key, measures), key, measures)
