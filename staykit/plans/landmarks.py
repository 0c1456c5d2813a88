"""Training rows for early mortality prediction: features as known some hours after admission.

    events ─ join admission time ─ state per stay and first landmark that knows the event
           ─ added up over the later landmarks ─ left join onto stays x landmarks

Every event enters one aggregate once, however many landmarks know it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.text import keyword_flag
from staykit.operators.events import finish_vital_state, lab_state, merge_lab_state, merge_vital_state, vital_state
from staykit.plans.features import outcome_choice
from staykit.sources.schemas import CRITICAL_LABS, KEY, MASKED_COLUMNS, STAY_COLUMNS

LANDMARK_HOURS = (6, 12, 24, 48)
# Parts each stay's events are dealt into for the join, so that one long stay fills no single task.
EVENT_PARTS = 8


def first_known(events: DataFrame, stays: DataFrame, event_id: str, hours: Sequence[int], key: str = KEY) -> DataFrame:
    """Events with ``known``: the stay and the first landmark by which the event was loaded.

    Events loaded after the last landmark, or of no known stay, are left out. The stays are
    never broadcast: repeated for each part they are far larger than their table's size tells.
    """
    admitted = stays.select(key, "unitadmittime", F.explode(F.sequence(F.lit(0), F.lit(EVENT_PARTS - 1))).alias("_part"))
    delay = F.unix_micros("loadedat") - F.unix_micros("unitadmittime")
    landmark = F.coalesce(*[F.when(delay <= h * 3_600_000_000, F.lit(h).cast("long")) for h in sorted(hours)])
    return (events.withColumn("_part", F.pmod(F.xxhash64(event_id), F.lit(EVENT_PARTS)).cast("int"))
            .join(admitted.hint("merge"), [key, "_part"]).withColumn("_hours", landmark).where("_hours is not null")
            .withColumn("known", F.struct(F.col(key).alias("stay"), F.col("_hours").alias("hours"))))


def at_later_landmarks(state: DataFrame, hours: Sequence[int]) -> DataFrame:
    """A state per first landmark, repeated for every later one."""
    later = F.filter(F.array(*[F.lit(h).cast("long") for h in hours]), lambda h: h >= F.col("known.hours"))
    return (state.withColumn("_hours", F.explode(later))
            .withColumn("known", F.struct(F.col("known.stay").alias("stay"), F.col("_hours").alias("hours")))
            .drop("_hours"))


def landmark_features(stays: DataFrame, stay_outcomes: DataFrame, lab_results: DataFrame, vital_signs: DataFrame,
                      hours: Sequence[int] = LANDMARK_HOURS, key: str = KEY) -> DataFrame:
    """One row per stay and landmark: the prediction-safe features from what was loaded by then.

    ``in_unit`` tells whether the stay still lasted at the landmark; ``expired``
    is its outcome, null for stays without an outcome row.
    """
    labs = merge_lab_state(at_later_landmarks(
        lab_state(first_known(lab_results, stays, "labid", hours, key), "known"), hours), "known")
    vitals = finish_vital_state(merge_vital_state(at_later_landmarks(
        vital_state(first_known(vital_signs, stays, "vitalperiodicid", hours, key), "known"), hours), "known"), "known")
    died = outcome_choice(stay_outcomes, key).select(
        key, keyword_flag(F.col("actualicumortality"), "expired").alias("expired"))
    rows = (stays.select(*STAY_COLUMNS, "unitdischargeoffset").join(died, key, "left")
            .withColumn("hours", F.explode(F.array(*[F.lit(h).cast("long") for h in hours])))
            .withColumn("known", F.struct(F.col(key).alias("stay"), "hours")))
    flags = {f"has_{t}": F.coalesce(f"has_{t}", F.lit(False)) for t in CRITICAL_LABS}
    return (rows.join(labs, "known", "left").join(vitals, "known", "left").withColumns(flags)
            .select(key, "hours", *[c for c in MASKED_COLUMNS if c != key],
                    (F.col("unitdischargeoffset") > 60 * F.col("hours")).alias("in_unit"), "expired"))
