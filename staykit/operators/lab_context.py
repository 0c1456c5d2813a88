"""The critical lab values that were known at a given time, free of hindsight.

A lab result may be delivered again with corrections. Each version is known from its load
time until the next version arrives. Versions that were never replaced, nearly all, are
found by an as-of join; replaced ones meet the questions of the days on which they held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.numeric import finite_or_null
from staykit.operators.asof import largest_so_far
from staykit.sources.schemas import CRITICAL_LABS, KEY

DAY = 86_400


def known_lab_values(questions: DataFrame, labs: DataFrame, question_id: str, at: str,
                     tests: Sequence[str] = CRITICAL_LABS, key: str = KEY) -> DataFrame:
    """``question_id, test, key, value, drawn_at``: each stay's last drawn value of each test, as known at ``at``.

    A result counts for every test whose name its lower-cased ``labname`` contains. Of a
    ``labid``'s versions loaded by then only the latest counts, even if it lost its value.
    Results drawn at the same time rank by ``labid``. Every question has a row for each test.
    """
    versions = labs.groupBy("labid", "loadedat").agg(
        F.first(F.struct(key, "labname", "labresult", "labresulttime")).alias("row"))
    until = F.lead("loadedat").over(Window.partitionBy("labid").orderBy("loadedat"))
    named = F.filter(F.array(*map(F.lit, tests)), lambda t: F.lower("row.labname").contains(t))
    value = finite_or_null(F.col("row.labresult"))
    known = (versions.withColumn("until", until).where(value.isNotNull())
             .select(F.col(f"row.{key}").alias(key), F.explode(named).alias("test"), F.col("loadedat").alias(at), "until",
                     F.struct(F.col("row.labresulttime").alias("drawn_at"), "labid", value.alias("value")).alias("found")))

    asked = questions.select(question_id, key, at, F.explode(F.array(*map(F.lit, tests))).alias("test"))
    lasting = largest_so_far(known.where("until is null"), asked, [key, "test"], at, "found")

    def day(column: str):
        return F.floor(F.unix_timestamp(column) / DAY)

    replaced = known.where("until is not null").withColumnRenamed(at, "since").withColumn(
        "day", F.explode(F.sequence(day("since"), day("until"))))
    held = (asked.withColumn("day", day(at)).join(replaced, [key, "test", "day"])
            .where((F.col("since") <= F.col(at)) & (F.col(at) < F.col("until")))
            .groupBy(question_id, "test").agg(F.max("found").alias("held")))
    return (lasting.join(held, [question_id, "test"], "left").withColumn("found", F.greatest("found", "held"))
            .select(question_id, "test", key, "found.value", "found.drawn_at"))
