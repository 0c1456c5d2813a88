"""What a patient's earlier stays tell at admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.sources.schemas import KEY


def patient_history(stays: DataFrame, key: str = KEY) -> DataFrame:
    """Per stay, the patient's earlier stays and those of them that had ended by its admission.

    Returns ``key, earlier_stays, finished_stays, last_stayid, hours_since_last,
    finished_minutes``. Each stay enters the patient's timeline twice: it asks at its
    admission, and it counts from its end on. Running totals along the timeline answer
    all questions in one pass, and nothing later than an admission reaches its row.
    """
    minutes = F.col("unitdischargeoffset")
    ended = F.timestamp_micros(F.unix_micros("unitadmittime") + minutes * 60_000_000)
    # A stay that ended at its own admission is earlier only from the next moment on.
    counts_from = F.greatest(ended, F.timestamp_micros(F.unix_micros("unitadmittime") + 1))
    earlier = F.rank().over(Window.partitionBy("uniquepid").orderBy("unitadmittime")) - 1
    asks = stays.select("uniquepid", F.col("unitadmittime").alias("at"), key, earlier.cast("long").alias("earlier_stays"))
    ends = stays.where(minutes.isNotNull()).select(
        "uniquepid", counts_from.alias("at"), F.struct(ended.alias("ended"), F.col(key).alias("stay")).alias("last"), minutes.alias("minutes"))
    so_far = Window.partitionBy("uniquepid").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = asks.unionByName(ends, allowMissingColumns=True).withColumns({
        "finished_stays": F.count("last").over(so_far), "last": F.max("last").over(so_far),
        "finished_minutes": F.coalesce(F.sum("minutes").over(so_far), F.lit(0))})
    hours = (F.unix_micros("at") - F.unix_micros("last.ended")) / 3_600_000_000
    return timeline.where("earlier_stays is not null").select(
        key, "earlier_stays", "finished_stays", F.col("last.stay").alias("last_stayid"), hours.alias("hours_since_last"),
        "finished_minutes")
