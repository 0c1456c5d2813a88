"""The stay feature table: one row per ICU stay, twenty columns.

Plan shape, all keyed on the stay id:

    stays ─┬─ left ─ one outcome row per stay      (aggregate, unique key)
           ├─ left ─ severity keys                 (adds nothing; pruned by the optimizer)
           ├─ left ─ lab state per stay            (one aggregate: count + five flags)
           └─ left ─ vital state per stay          (one aggregate: sums, counts, maxima)

Every input is aggregated by the key before joining, so the event feeds are
never multiplied against each other, and each join reuses the hash
partitioning the aggregates already produced. No side is forced to broadcast:
the lookups grow with the stay table, and adaptive execution converts a join
to broadcast only when a side's measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.text import keyword_flag
from staykit.operators.dedup import one_row_per_key
from staykit.operators.events import finish_vital_state, lab_state, vital_state
from staykit.sources.schemas import (
    CRITICAL_LABS,
    FEATURE_COLUMNS,
    KEY,
    MASKED_COLUMNS,
    OUTCOME_COLUMNS,
    STAY_COLUMNS,
    VITAL_MEASURES,
)


def outcome_choice(outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """One (actualicumortality, actualiculos) pair per stay, taken from a single row."""
    return one_row_per_key(outcomes.select(key, "actualicumortality", "actualiculos"), key)


def assemble_features(stays: DataFrame, outcomes: DataFrame | None,
                      labs_state: DataFrame | None, vitals_state: DataFrame | None,
                      severity: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """Joins per-stay pieces onto the entity table and orders the twenty columns.

    ``labs_state`` and ``vitals_state`` are outputs of the event operators;
    ``None`` means the source is unavailable: lab_count becomes 0 with false
    flags, and vital statistics become typed nulls. A stay with no events in
    an available source keeps a null lab_count and false flags.
    """
    df = stays.select(*STAY_COLUMNS)
    if outcomes is not None:
        df = df.join(outcome_choice(outcomes, key), key, "left")
    else:
        df = df.withColumns({"actualicumortality": F.lit(None).cast("string"),
                             "actualiculos": F.lit(None).cast("double")})
    if severity is not None:
        # Severity inputs add no feature column; the join keeps the documented
        # shape and is removed by the optimizer because nothing reads it.
        df = df.join(severity.select(key).distinct(), key, "left")
    if labs_state is not None:
        df = df.join(labs_state, key, "left").withColumns(
            {f"has_{k}": F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in CRITICAL_LABS})
    else:
        df = df.withColumns({"lab_count": F.lit(0).cast("long"),
                             **{f"has_{k}": F.lit(False) for k in CRITICAL_LABS}})
    if vitals_state is not None:
        df = df.join(finish_vital_state(vitals_state, key), key, "left")
    else:
        df = df.withColumns({f"{m}_{s}": F.lit(None).cast("double")
                             for m in VITAL_MEASURES for s in ("mean", "max")})
    df = df.withColumn("expired", keyword_flag(F.col("actualicumortality"), "expired"))
    return df.select(*FEATURE_COLUMNS)


def build_stay_features(stays: DataFrame, stay_outcomes: DataFrame | None,
                        severity_vars: DataFrame | None, lab_results: DataFrame | None,
                        vital_signs: DataFrame | None, key: str = KEY) -> DataFrame:
    """The twenty-column feature table, one row per ``stays`` row (lazy)."""
    return assemble_features(
        stays,
        stay_outcomes,
        lab_state(lab_results, key) if lab_results is not None else None,
        vital_state(vital_signs, key) if vital_signs is not None else None,
        severity=severity_vars,
        key=key,
    )


def mask_outcomes(features: DataFrame) -> DataFrame:
    """Drops the outcome columns so no label can reach a prompt.

    Absent columns are ignored. Because the outcome lookup is a unique-key
    aggregate, the optimizer removes its join entirely once nothing reads it.
    """
    return features.drop(*OUTCOME_COLUMNS)


def masked_features(stays: DataFrame, lab_results: DataFrame | None,
                    vital_signs: DataFrame | None, severity_vars: DataFrame | None = None,
                    key: str = KEY) -> DataFrame:
    """The prediction-safe feature table (17 columns); never reads outcomes."""
    feats = build_stay_features(stays, None, severity_vars, lab_results, vital_signs, key)
    return feats.select(*MASKED_COLUMNS)


def cohort_features(features: DataFrame, cohort_ids: DataFrame, key: str = KEY) -> DataFrame:
    """Feature rows of the stays in a cohort given as a (possibly long) id table.

    A left-semi join keeps each stay once however often the id repeats; ids
    with no stay give nothing. Adaptive execution broadcasts the id side only
    when its measured size is small.
    """
    return features.join(cohort_ids.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def feature_drift(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Per column, how a rebuilt feature table differs from the one it replaces.

    One row per column of ``after`` (other than the key), in table order:
    row counts of both builds, null counts, means (numbers and booleans as
    0/1; null for text), and ``changed``: stays present in both builds whose
    value differs, nulls compared as values. Computed as one full outer join
    on the stay key followed by a single aggregate.
    """
    cols = [c for c in after.columns if c != key]
    types = {f.name: f.dataType for f in after.schema.fields}
    b = before.select(key, F.lit(True).alias("__b"), *[F.col(c).alias(f"b{i}") for i, c in enumerate(cols)])
    a = after.select(key, F.lit(True).alias("__a"), *[F.col(c).alias(f"a{i}") for i, c in enumerate(cols)])
    both = b.join(a, key, "full")
    in_b, in_a = F.col("__b").isNotNull(), F.col("__a").isNotNull()
    aggs = [F.count_if(in_b).alias("rows_before"), F.count_if(in_a).alias("rows_after")]
    for i, c in enumerate(cols):
        numeric = isinstance(types[c], (T.NumericType, T.BooleanType))
        aggs += [
            F.count_if(in_b & F.col(f"b{i}").isNull()).alias(f"nb{i}"),
            F.count_if(in_a & F.col(f"a{i}").isNull()).alias(f"na{i}"),
            (F.avg(F.col(f"b{i}").cast("double")) if numeric else F.lit(None).cast("double")).alias(f"mb{i}"),
            (F.avg(F.col(f"a{i}").cast("double")) if numeric else F.lit(None).cast("double")).alias(f"ma{i}"),
            F.count_if(in_b & in_a & ~F.col(f"b{i}").eqNullSafe(F.col(f"a{i}"))).alias(f"ch{i}"),
        ]
    summary = both.agg(*aggs)
    return summary.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(c).alias("column"),
                 F.col("rows_before").alias("rows_before"), F.col("rows_after").alias("rows_after"),
                 F.col(f"nb{i}").alias("nulls_before"), F.col(f"na{i}").alias("nulls_after"),
                 F.col(f"mb{i}").alias("mean_before"), F.col(f"ma{i}").alias("mean_after"),
                 F.col(f"ch{i}").alias("changed"))
        for i, c in enumerate(cols)])))
