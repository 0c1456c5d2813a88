"""Values of single readings: critical lab results per stay, and vital signs by the hour.

Both feeds deliver some readings more than once. Here the delivery loaded last
is the reading, so a repeated delivery changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.numeric import finite_or_null, measure_value
from staykit.functions.text import contains_keyword
from staykit.operators.dedup import latest_per_group
from staykit.sources.schemas import CRITICAL_LABS, KEY, VITAL_MEASURES


def critical_lab_values(labs: DataFrame, key: str = KEY, tests: Sequence[str] = CRITICAL_LABS) -> DataFrame:
    """Per stay and test: results, results with a value, and the first, last, lowest and highest value.

    A result belongs to every test whose name its lower-cased lab name contains.
    Null, NaN and infinite results have no value. First and last go by the time
    drawn, then by ``labid``.
    """
    results = latest_per_group(labs, ["labid"], ["loadedat"],
                               ["labid", "loadedat", key, "labname", "labresulttime", "labresult"])
    named = F.filter(F.array(*[F.when(contains_keyword(F.col("labname"), t), F.lit(t)) for t in tests]),
                     lambda t: t.isNotNull())
    rows = results.select(key, F.explode(named).alias("test"), "labresulttime", "labid",
                          finite_or_null(F.col("labresult")).alias("value"))
    timed = F.when(F.col("value").isNotNull(), F.struct("labresulttime", "labid", "value"))
    return rows.groupBy(key, "test").agg(
        F.count(F.lit(1)).alias("results"), F.count("value").alias("value_count"),
        F.min(timed)["value"].alias("first_value"), F.max(timed)["value"].alias("last_value"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"))


def hourly_vitals(vitals: DataFrame, key: str = KEY, measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """One row per stay and hour with readings: their number and each measure's mean.

    An hour without a value of a measure takes the mean of the stay's latest
    earlier hour that has one; ``<measure>_age`` tells how many hours old it is.
    Only hourly rows are put in order, so a feed of many readings is reduced first.
    """
    readings = latest_per_group(vitals, ["vitalperiodicid"], ["loadedat"],
                                ["vitalperiodicid", "loadedat", key, "observationoffset", *measures])
    types = {f.name: f.dataType for f in vitals.schema.fields}
    hours = readings.groupBy(key, F.floor(F.col("observationoffset") / 60).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(measure_value(F.col(m), types[m])).alias(m) for m in measures])
    so_far = Window.partitionBy(key).orderBy("hour")
    carried = hours.select(key, "hour", "readings", *[
        F.last(F.when(F.col(m).isNotNull(), F.struct("hour", m)), ignorenulls=True).over(so_far).alias(m)
        for m in measures])
    return carried.select(key, "hour", "readings", *[c for m in measures for c in (
        F.col(f"{m}.{m}").alias(m), (F.col("hour") - F.col(f"{m}.hour")).alias(f"{m}_age"))])
