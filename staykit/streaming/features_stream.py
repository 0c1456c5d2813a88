"""Keeping the feature store current while lab and vital rows stream in.

Both feeds are mapped to per-row partial state (a lab row adds 1 to the
count and its keyword flags; a vital row adds its exact measure terms) and
unioned into one stream, aggregated by stay with no watermark: rows arriving
late, by any delay, still count. The state holds one small row per stay
(bounded by the stay table), kept in the state store.

In update mode each micro-batch yields the *current totals* of the stays it
changed. ``foreachBatch`` writes just those rows to the store's change log
(``_changes/batch_id=N``), so a batch costs in proportion to the stays it
changed, not to the store; replaying a batch after a failure rewrites the
same folder with the same totals, so nothing is counted twice.

Readers take, for each stay, its latest change newer than the row's
``changes_through`` watermark (totals are cumulative, so the latest change
is the whole state). Compaction folds pending changes into the touched
store buckets once, raises their watermark and notes the last batch it
folded. It is idempotent and deletes nothing: later reads skip the batches
that a finished compaction has folded.

At every start the store takes the current stays and outcomes. The change log
also holds the totals of stays that the store lacked when their events came, so a
new stay enters with all its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staykit.functions.numeric import measure_value
from staykit.functions.text import contains_keyword
from staykit.operators.dedup import latest_per_group
from staykit.operators.events import SUM_COLUMNS, measure_state
from staykit.plans.features import outcome_choice
from staykit.plans.upsert import (
    _store_rows,
    bucket_count_for,
    bucket_of,
    current_base,
    emptied_buckets,
    finish_rewrites,
    stay_differences,
    stored_bucket_count,
    stored_rows,
    read_store_features,
    rewrite_buckets,
    written_once,
)
from staykit.sources.catalog import path_exists
from staykit.sources.schemas import CRITICAL_LABS, FEATURE_COLUMNS, KEY, STAY_COLUMNS, VITAL_MEASURES

_EMPTY = "1970-01-01T00:00:00Z"


def _partial_columns(lab: bool, measures: Sequence[str], types: dict, key: str,
                     name_col: str) -> list[Column]:
    cols: list[Column] = [F.col(key)]
    cols.append((F.lit(1) if lab else F.lit(None)).cast("long").alias("lab_one"))
    for k in CRITICAL_LABS:
        flag = contains_keyword(F.col(name_col), k) if lab else F.lit(None)
        cols.append(flag.cast("boolean").alias(f"has_{k}"))
    for m in measures:
        value = measure_value(F.col(m), types[m]) if (not lab and m in types) else F.lit(None)
        cols.append(value.cast("double").alias(m))
    return cols


def event_partials(labs: DataFrame, vitals: DataFrame, key: str = KEY,
                   name_col: str = "labname",
                   measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Both feeds as one stream of per-row partial state with a common schema."""
    lab_rows = labs.select(*_partial_columns(True, measures, {}, key, name_col))
    types = {f.name: f.dataType for f in vitals.schema.fields}
    vital_rows = vitals.select(*_partial_columns(False, measures, types, key, name_col))
    return lab_rows.unionByName(vital_rows)


def running_state(partials: DataFrame, key: str = KEY,
                  measures: Sequence[str] = VITAL_MEASURES) -> DataFrame:
    """Per-stay totals, in the store's state layout (lab columns, sums, counts, maxima)."""
    aggs: list[Column] = [F.sum("lab_one").cast("long").alias("lab_count"),
                          *[F.bool_or(f"has_{k}").alias(f"has_{k}") for k in CRITICAL_LABS]]
    for m in measures:
        aggs += measure_state(m, F.col(m))
    return partials.groupBy(key).agg(*aggs)


def initialise_store(spark: SparkSession, path: str, stays: DataFrame, outcomes: DataFrame,
                     n_buckets: int | None = None, key: str = KEY) -> None:
    """Writes one store row per stay with no events yet (skipped if the store exists)."""
    if path_exists(spark, path):
        return
    n_buckets = bucket_count_for(stays, n_buckets)
    base = stays.select(*STAY_COLUMNS).join(outcome_choice(outcomes, key), key, "left")
    empty_labs = base.select(key, F.lit(None).cast("long").alias("lab_count"),
                             *[F.lit(None).cast("boolean").alias(f"has_{k}") for k in CRITICAL_LABS]
                             ).where(F.lit(False))
    empty_vitals = base.select(key, *[F.lit(None).cast(t).alias(c) for c, t in SUM_COLUMNS.items()],
                               *[F.lit(None).cast("double").alias(f"{m}_max") for m in VITAL_MEASURES]
                               ).where(F.lit(False))
    rows = _store_rows(base, empty_labs, empty_vitals, F.lit(_EMPTY).cast("timestamp"), n_buckets, key)
    rows.write.mode("overwrite").partitionBy("bucket").parquet(path)


LAB_COLUMNS = ("lab_count", *[f"has_{k}" for k in CRITICAL_LABS])
VITAL_COLUMNS = (*SUM_COLUMNS, *[f"{m}_max" for m in VITAL_MEASURES])


def changes_path(store_path: str) -> str:
    """Where a store's streamed changes live (hidden from reads of the store itself)."""
    return f"{store_path}/_changes"


def folded_path(store_path: str) -> str:
    """Where finished compactions note the last change batch they folded."""
    return f"{store_path}/_folded"


def folded_through(spark: SparkSession, store_path: str) -> int:
    """The last change batch that the whole store holds (-1 for none)."""
    if not path_exists(spark, folded_path(store_path)):
        return -1
    last = spark.read.schema("batch_id long").parquet(folded_path(store_path)).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def write_changes(totals: DataFrame, store_path: str, batch_id: int, key: str = KEY) -> None:
    """Writes one micro-batch's updated totals as change batch ``batch_id``."""
    (totals.select(key, *LAB_COLUMNS, *VITAL_COLUMNS).write.mode("overwrite")
     .parquet(f"{changes_path(store_path)}/batch_id={batch_id}"))


def pending_changes(spark: SparkSession, store_path: str, stored: DataFrame,
                    key: str = KEY) -> DataFrame | None:
    """Per stay, its latest change newer than the row's watermark (None without a log).

    Change batches that a finished compaction has folded are pruned by partition.
    """
    if not path_exists(spark, changes_path(store_path)):
        return None
    changes = spark.read.parquet(changes_path(store_path))
    recent = changes.where(F.col("batch_id") > F.lit(folded_through(spark, store_path)))
    latest = latest_per_group(recent, [key], ["batch_id"])
    return (latest.join(stored.select(key, "changes_through"), key)
            .where(F.col("batch_id") > F.col("changes_through")).drop("changes_through"))


def refresh_stays(spark: SparkSession, store_path: str, stays: DataFrame, outcomes: DataFrame, key: str = KEY) -> None:
    """Takes new, corrected and withdrawn stays into the store; new ones with their latest streamed totals."""
    finish_rewrites(spark, store_path)
    stored, n_buckets = stored_rows(spark, store_path, key), stored_bucket_count(spark, store_path)
    changes = written_once(stay_differences(stored, stays, outcomes, key), "stay_changes")
    if changes.isEmpty():
        return
    touched = changes.select(bucket_of(F.col(key), n_buckets).alias("bucket")).distinct()
    old = stored.join(touched, "bucket", "left_semi")
    states = old.select(key, *LAB_COLUMNS, *VITAL_COLUMNS, "changes_through")
    if path_exists(spark, changes_path(store_path)):
        new = changes.where("change = 'new'").select(key)
        latest = latest_per_group(spark.read.parquet(changes_path(store_path)).join(new, key, "left_semi"), [key], ["batch_id"])
        states = states.unionByName(latest.withColumnRenamed("batch_id", "changes_through").select(*states.columns))
    base = current_base(old, changes, key=key).join(states.select(key, "changes_through"), key, "left")
    rows = written_once(_store_rows(
        base, states.select(key, *LAB_COLUMNS), states.select(key, *VITAL_COLUMNS), F.lit(_EMPTY).cast("timestamp"),
        n_buckets, key, F.coalesce("changes_through", F.lit(-1))), "merged_stays")
    rewrite_buckets(spark, store_path, rows.unionByName(emptied_buckets(touched, rows, n_buckets)))


def _with_changes(stored: DataFrame, latest: DataFrame, n_buckets: int, key: str,
                  changes_through: Column | None) -> DataFrame:
    """Store rows of the changed stays, rebuilt from their latest totals."""
    base = stored.join(latest.select(key), key, "left_semi").select(
        *STAY_COLUMNS, "actualicumortality", "actualiculos")
    return _store_rows(base, latest.select(key, *LAB_COLUMNS), latest.select(key, *VITAL_COLUMNS),
                       F.lit(_EMPTY).cast("timestamp"), n_buckets, key, changes_through)


def current_features(spark: SparkSession, store_path: str, key: str = KEY) -> DataFrame:
    """The store's feature table with all streamed changes applied (no rewrite)."""
    stored = stored_rows(spark, store_path, key)
    latest = pending_changes(spark, store_path, stored, key)
    if latest is None:
        return stored.select(*FEATURE_COLUMNS)
    changed = _with_changes(stored, latest, stored_bucket_count(spark, store_path), key, None)
    unchanged = stored.join(latest.select(key), key, "left_anti")
    return unchanged.select(*FEATURE_COLUMNS).unionByName(changed.select(*FEATURE_COLUMNS))


def compact_changes(spark: SparkSession, store_path: str, key: str = KEY) -> None:
    """Folds pending changes into the store, rewriting only the buckets they touch."""
    finish_rewrites(spark, store_path)
    stored = stored_rows(spark, store_path, key)
    latest = pending_changes(spark, store_path, stored, key)
    if latest is None:
        return
    latest = latest.persist()
    try:
        top = latest.agg(F.max("batch_id")).first()[0]
        if top is None:
            return
        n_buckets = stored_bucket_count(spark, store_path)
        touched = latest.select(bucket_of(F.col(key), n_buckets).alias("bucket")).distinct()
        old = stored.join(touched, "bucket", "left_semi")
        kept = old.join(latest.select(key), key, "left_anti").drop("bucket")
        changed = _with_changes(old, latest, n_buckets, key, F.lit(top))
        rows = (kept.withColumn("changes_through", F.lit(top).cast("long"))
                .withColumn("bucket", bucket_of(F.col(key), n_buckets))
                .select(*changed.columns).unionByName(changed))
        rewrite_buckets(spark, store_path, rows)
        (spark.range(1).select(F.lit(top).cast("long").alias("batch_id")).write.mode("append")
         .parquet(folded_path(store_path)))
    finally:
        latest.unpersist()


def run_feature_stream(spark: SparkSession, labs_stream: DataFrame, vitals_stream: DataFrame,
                       stays: DataFrame, outcomes: DataFrame, store_path: str,
                       checkpoint_path: str, n_buckets: int | None = None,
                       available_now: bool = True,
                       key: str = KEY) -> StreamingQuery:
    """Starts the stream that keeps ``store_path`` current; returns the running query.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped. Restarting with the same checkpoint
    resumes where it left off.
    """
    if path_exists(spark, store_path):
        refresh_stays(spark, store_path, stays, outcomes, key)
    else:
        initialise_store(spark, store_path, stays, outcomes, n_buckets, key)
    totals = running_state(event_partials(labs_stream, vitals_stream, key), key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, store_path, batch_id, key)

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_features(spark: SparkSession, labs_stream: DataFrame, vitals_stream: DataFrame,
                    stays: DataFrame, outcomes: DataFrame, store_path: str,
                    checkpoint_path: str, n_buckets: int | None = None) -> DataFrame:
    """Runs the stream over everything available, compacts, and returns the store's features."""
    query = run_feature_stream(spark, labs_stream, vitals_stream, stays, outcomes, store_path,
                               checkpoint_path, n_buckets)
    query.awaitTermination()
    compact_changes(spark, store_path)
    return read_store_features(spark, store_path)
