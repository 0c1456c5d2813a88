"""An incrementally merged feature store, and prediction reports kept in step with it.

The store is one Parquet table partitioned by ``bucket`` (a hash of the stay
key). Each row holds a stay's entity columns, its chosen outcome pair, the
mergeable state of its events (lab count and flags; exact sums, counts and
maxima of vital measures), the finished feature columns, and
``loaded_through``: the load time up to which events have been merged into
the row's bucket.

Merging a window of newly loaded events ``[since, until)``:

1. summarise the new rows per stay (one aggregate per feed, map-side combined);
2. leave out rows loaded before their bucket's ``loaded_through``, which an
   earlier run has merged, so no row is counted twice;
3. add the new state to the stored state of the touched buckets, refinish the
   features and stage the rewritten buckets beside the store;
4. overwrite just those bucket partitions (dynamic partition overwrite).

:func:`merge_changes` also takes the current stays and outcomes. Stays that are new
to the store enter with all their events, however old; corrected stays take their new
values and keep their state; withdrawn stays leave.

Reading the store prunes partitions, so untouched buckets are neither read
nor rewritten. The bucket count is fixed when a store is built (by default
one bucket per ``ROWS_PER_BUCKET`` stays) and recorded in every row, so
merges always hash keys the way the store was written.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.text import keyword_flag
from staykit.operators.dedup import one_row_per_key
from staykit.operators.events import (
    SUM_COLUMNS,
    lab_state,
    measure_mean,
    merge_lab_state,
    merge_vital_state,
    vital_state,
)
from staykit.plans.features import outcome_choice
from staykit.plans.prediction import PREDICTION_INSTRUCTION, REPORT_COLUMNS, prediction_prompts, \
    predict_and_score
from staykit.operators.scoring import stay_labels
from staykit.session import work_folder
from staykit.sources.catalog import path_exists, read_sources
from staykit.sources.schemas import (
    CRITICAL_LABS,
    FEATURE_COLUMNS,
    KEY,
    MASKED_COLUMNS,
    STAY_COLUMNS,
    VITAL_MEASURES,
)

REWRITES, APPLIED = "_rewrites", "_APPLIED"
OPEN_END = "9999-12-31T23:59:59.999999Z"

# Stays per bucket when a store is built without an explicit bucket count;
# about 50 MB of Parquet per bucket file.
ROWS_PER_BUCKET = 200_000


def bucket_of(key: Column, n_buckets: int) -> Column:
    """The store bucket of a stay key."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def bucket_count_for(rows: DataFrame, n_buckets: int | None = None) -> int:
    """An explicit bucket count, or one sized from the row count (one aggregate)."""
    if n_buckets:
        return n_buckets
    return max(1, -(-rows.count() // ROWS_PER_BUCKET))


def stored_bucket_count(spark: SparkSession, path: str) -> int:
    """The bucket count a store or report was written with."""
    return int(spark.read.parquet(path).select("bucket_count").limit(1).first()[0])


def _as_timestamp(value: str | None) -> Column:
    """A load-time bound; give a zone (for example '2025-07-01T00:00:00Z')."""
    return F.lit(value or OPEN_END).cast("timestamp")


def _store_rows(base: DataFrame, labs: DataFrame, vitals: DataFrame, loaded_through: Column,
                n_buckets: int, key: str, changes_through: Column | None = None) -> DataFrame:
    """Store rows: entity and outcome columns (``base``) with merged event state.

    Lab state is its own feature columns (count and flags); vital state adds
    the exact sums and counts behind each mean. Maxima are feature columns.
    ``changes_through`` is the last streamed change batch folded into the row
    (-1 for none).
    """
    if changes_through is None:
        changes_through = F.lit(-1)
    df = (base.join(labs, key, "left")
          .withColumns({f"has_{k}": F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in CRITICAL_LABS})
          .join(vitals, key, "left")
          .withColumns({f"{m}_mean": measure_mean(m) for m in VITAL_MEASURES})
          .withColumn("expired", keyword_flag(F.col("actualicumortality"), "expired")))
    return df.select(*FEATURE_COLUMNS, *SUM_COLUMNS, loaded_through.alias("loaded_through"),
                     changes_through.cast("long").alias("changes_through"),
                     F.lit(n_buckets).alias("bucket_count"),
                     bucket_of(F.col(key), n_buckets).alias("bucket"))


def _old_states(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The lab and vital state that store rows hold."""
    labs = rows.where(F.col("lab_count").isNotNull()).select(key, "lab_count", *[f"has_{k}" for k in CRITICAL_LABS])
    return labs, rows.select(key, *SUM_COLUMNS, *[f"{m}_max" for m in VITAL_MEASURES])


def written_once(df: DataFrame, name: str) -> DataFrame:
    """A table that several steps read, written to the shared work folder."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_whole(rows: DataFrame, path: str) -> None:
    """Writes a full build; buckets of an earlier build do not survive."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("bucket").parquet(path))


def rewrite_buckets(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Replaces the bucket partitions present in ``rows``, leaving all others untouched.

    The new buckets are first written in full beside the store, under a name that
    readers of the store skip. If the run stops while they replace the old ones,
    :func:`finish_rewrites` repeats the replacement from there.
    """
    staging = f"{path}/{REWRITES}/{time.time_ns():020d}"
    rows.write.partitionBy("bucket").parquet(staging)
    _apply_rewrite(spark, path, staging)
    remove_folder(spark, staging)


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Completes bucket replacements that a stopped run had staged in full."""
    folder = f"{path}/{REWRITES}"
    if not path_exists(spark, folder):
        return
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    for staging in sorted(f"{folder}/{status.getPath().getName()}" for status in found):
        if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}/{APPLIED}"):
            _apply_rewrite(spark, path, staging)


def _apply_rewrite(spark: SparkSession, path: str, staging: str) -> None:
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staging}/{APPLIED}")
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this module created (best effort)."""
    try:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    except Exception:
        pass


def build_store(spark: SparkSession, path: str, stays: DataFrame, outcomes: DataFrame,
                labs: DataFrame, vitals: DataFrame, loaded_through: str,
                n_buckets: int | None = None, key: str = KEY) -> DataFrame:
    """Builds the store from events loaded before ``loaded_through`` and writes it."""
    n_buckets = bucket_count_for(stays, n_buckets)
    base = stays.select(*STAY_COLUMNS).join(outcome_choice(outcomes, key), key, "left")
    rows = _store_rows(base, lab_state(labs, key), vital_state(vitals, key),
                       _as_timestamp(loaded_through), n_buckets, key)
    _write_whole(rows, path)
    return read_store_features(spark, path)


def read_store_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table held in a store (twenty columns)."""
    return stored_rows(spark, path).select(*FEATURE_COLUMNS)


def stored_rows(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """The stays of a store with their state; a bucket whose stays all left holds one row without a key."""
    return spark.read.parquet(path).where(F.col(key).isNotNull())


def stay_differences(stored: DataFrame, stays: DataFrame, outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """``key, change, now``: stays that are ``new``, ``corrected`` or ``withdrawn`` since ``stored`` was built.

    ``now`` holds the current entity and outcome columns, null for a withdrawn stay.
    """
    columns = [c for c in (*STAY_COLUMNS, "actualicumortality", "actualiculos") if c != key]
    current = stays.select(*STAY_COLUMNS).join(outcome_choice(outcomes, key), key, "left")
    both = current.select(key, F.struct(*columns).alias("now")).join(
        stored.select(key, F.struct(*columns).alias("was")), key, "full")
    change = (F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "withdrawn")
              .when(~F.col("now").eqNullSafe(F.col("was")), "corrected"))
    return both.withColumn("change", change).where("change is not null").select(key, "change", "now")


def current_base(old: DataFrame, changes: DataFrame, *carried: str, key: str = KEY) -> DataFrame:
    """Entity, outcome and ``carried`` columns of stored rows after ``changes``; carried ones are null for new stays."""
    columns = [c for c in (*STAY_COLUMNS, "actualicumortality", "actualiculos") if c != key]
    merged = old.select(key, F.struct(*columns).alias("was"), *carried).join(changes, key, "full")
    return merged.where("change is null or change <> 'withdrawn'").withColumn(
        "row", F.coalesce("now", "was")).select(key, "row.*", *carried)


def emptied_buckets(touched: DataFrame, rows: DataFrame, n_buckets: int) -> DataFrame:
    """One row without a key for each touched bucket that ``rows`` leaves empty, so that its old rows are replaced."""
    gone = (touched.join(rows.select("bucket").distinct(), "bucket", "left_anti")
            .withColumn("bucket_count", F.lit(n_buckets)))
    return gone.select(*[F.col(f.name) if f.name in gone.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in rows.schema.fields])


def merge_changes(spark: SparkSession, path: str, stays: DataFrame, outcomes: DataFrame, labs: DataFrame,
                  vitals: DataFrame, until: str | None = None, key: str = KEY) -> DataFrame:
    """Brings the store up to date with all five sources as they are now and returns its features.

    ``labs`` and ``vitals`` are the whole feeds. Of stays in the store only events that
    their bucket does not hold yet are read; of new stays, all loaded before ``until``.
    Safe to run again and after a stop part way through.
    """
    finish_rewrites(spark, path)
    n_buckets = stored_bucket_count(spark, path)
    merged = written_once(spark.read.parquet(path).groupBy("bucket").agg(F.max("loaded_through").alias("done")), "merged")
    stored = stored_rows(spark, path, key)
    changes = written_once(stay_differences(stored, stays, outcomes, key), "stay_changes")
    new = changes.where("change = 'new'").select(key)
    any_new, oldest = not new.isEmpty(), F.lit(merged.agg(F.min("done")).first()[0])

    def arrived(events: DataFrame) -> DataFrame:
        """Events that the store lacks: recent ones of its stays and all of new stays."""
        events = events.where(F.col("loadedat") < _as_timestamp(until))
        recent = (events.where(F.col("loadedat") >= oldest).withColumn("bucket", bucket_of(F.col(key), n_buckets))
                  .join(merged, "bucket").where(F.col("loadedat") >= F.col("done")).select(*events.columns))
        if not any_new:
            return recent
        return recent.join(new, key, "left_anti").unionByName(events.join(new, key, "left_semi"))

    labs_delta = written_once(lab_state(arrived(labs), key), "new_lab_state")
    vitals_delta = written_once(vital_state(arrived(vitals), key), "new_vital_state")
    touched = (changes.select(key).unionByName(labs_delta.select(key)).unionByName(vitals_delta.select(key))
               .where(F.col(key).isNotNull()).select(bucket_of(F.col(key), n_buckets).alias("bucket")).distinct())
    if touched.isEmpty():
        return read_store_features(spark, path)
    if until:
        end = _as_timestamp(until)
    else:  # just after the last event, so that later ones are still to come
        last = labs.select("loadedat").unionByName(vitals.select("loadedat")).where(F.col("loadedat") >= oldest)
        end = F.lit(last.agg(F.max("loadedat")).first()[0]) + F.expr("INTERVAL 0.000001 SECOND")

    old = stored.join(touched, "bucket", "left_semi")
    old_labs, old_vitals = _old_states(old, key)
    base = (current_base(old, changes, "changes_through", key=key)
            .withColumn("bucket", bucket_of(F.col(key), n_buckets)).join(merged, "bucket", "left").drop("bucket"))
    rows = _store_rows(base, merge_lab_state(old_labs.unionByName(labs_delta), key),
                       merge_vital_state(old_vitals.unionByName(vitals_delta), key),
                       F.greatest("done", end), n_buckets, key, F.coalesce("changes_through", F.lit(-1)))
    rows = written_once(rows, "merged_stays")
    rewrite_buckets(spark, path, rows.unionByName(emptied_buckets(touched, rows, n_buckets)))
    return read_store_features(spark, path)


def merge_events(spark: SparkSession, path: str, new_labs: DataFrame, new_vitals: DataFrame,
                 since: str, until: str | None = None, key: str = KEY) -> DataFrame:
    """Merges events loaded in ``[since, until)`` into the store and returns its features.

    Safe to run again, with overlapping windows, or after a stop part way
    through: each bucket counts only events loaded from its own
    ``loaded_through`` on.
    """
    finish_rewrites(spark, path)
    n_buckets = stored_bucket_count(spark, path)
    stored = stored_rows(spark, path, key)
    merged = spark.read.parquet(path).groupBy("bucket").agg(F.max("loaded_through").alias("done"))

    def unmerged(events: DataFrame) -> DataFrame:
        """Events of the window that their bucket does not hold yet."""
        window = events.where((F.col("loadedat") >= _as_timestamp(since)) & (F.col("loadedat") < _as_timestamp(until)))
        return (window.withColumn("bucket", bucket_of(F.col(key), n_buckets)).join(merged, "bucket")
                .where(F.col("loadedat") >= F.col("done")).drop("bucket", "done"))

    new_labs, new_vitals = unmerged(new_labs), unmerged(new_vitals)
    last = new_labs.select("loadedat").unionByName(new_vitals.select("loadedat")).agg(F.max("loadedat")).first()[0]
    if last is None:
        return read_store_features(spark, path)
    # An open window ends just after its last event, so that later events are still to come.
    end = _as_timestamp(until) if until else F.lit(last) + F.expr("INTERVAL 0.000001 SECOND")
    labs_delta, vitals_delta = lab_state(new_labs, key), vital_state(new_vitals, key)
    touched = (labs_delta.select(key).unionByName(vitals_delta.select(key))
               .select(bucket_of(F.col(key), n_buckets).alias("bucket")).distinct())
    old = stored.join(touched, "bucket", "left_semi")

    old_labs, old_vitals = _old_states(old, key)
    labs = merge_lab_state(old_labs.unionByName(labs_delta), key)
    vitals = merge_vital_state(old_vitals.unionByName(vitals_delta), key)
    base = old.select(*STAY_COLUMNS, "actualicumortality", "actualiculos")
    rewrite_buckets(spark, path, _store_rows(base, labs, vitals, end, n_buckets, key))
    return read_store_features(spark, path)


# ------------------------------------------------------------ prediction reports

def build_report(spark: SparkSession, path: str, masked: DataFrame, labels: DataFrame,
                 model: Callable[[str], str], n_buckets: int | None = None,
                 instruction: str = PREDICTION_INSTRUCTION, key: str = KEY) -> DataFrame:
    """Predicts every stay of ``masked`` and writes the report, bucketed by stay."""
    n_buckets = bucket_count_for(masked, n_buckets)
    report = predict_and_score(prediction_prompts(masked, instruction, key), labels, model, key)
    _write_whole(report.withColumns({"bucket_count": F.lit(n_buckets),
                                     "bucket": bucket_of(F.col(key), n_buckets)}), path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def merge_report(spark: SparkSession, path: str, masked: DataFrame, labels: DataFrame,
                 model: Callable[[str], str], replies_path: str,
                 instruction: str = PREDICTION_INSTRUCTION, key: str = KEY) -> DataFrame:
    """Re-predicts only stays whose prompt changed and merges them into the stored report.

    New replies are first appended to ``replies_path`` keyed by (stay, prompt);
    a run resumed after a stop reuses those instead of calling the model
    again. Only report buckets holding a changed stay are rewritten.
    """
    finish_rewrites(spark, path)
    n_buckets = stored_bucket_count(spark, path)
    prompts = prediction_prompts(masked.select(*MASKED_COLUMNS), instruction, key)
    stored = spark.read.parquet(path)
    changed = written_once(
        prompts.join(stored.select(key, F.col("prompt").alias("__old")), key, "left")
        .where(F.col("__old").isNull() | (F.col("__old") != F.col("prompt"))).select(key, "prompt"), "changed_prompts")

    done = (spark.read.parquet(replies_path).select(key, "prompt")
            if path_exists(spark, f"{replies_path}/_SUCCESS") else None)
    todo = changed if done is None else changed.join(done, [key, "prompt"], "left_anti")
    fresh = predict_and_score(todo, labels, model, key)
    fresh.write.mode("append").parquet(replies_path)

    replies = one_row_per_key(spark.read.parquet(replies_path).join(changed, [key, "prompt"], "left_semi"),
                              [key, "prompt"])
    touched = replies.select(bucket_of(F.col(key), n_buckets).alias("bucket")).distinct()
    keep = stored.join(touched, "bucket", "left_semi").join(replies.select(key), key, "left_anti")
    rows = (keep.select(*REPORT_COLUMNS)
            .unionByName(replies.select(*REPORT_COLUMNS))
            .withColumns({"bucket_count": F.lit(n_buckets),
                          "bucket": bucket_of(F.col(key), n_buckets)}))
    rewrite_buckets(spark, path, rows)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def merge_changes_job(spark: SparkSession, source_dir: str, store_path: str, until: str | None = None) -> DataFrame:
    """Merges new, corrected and withdrawn stays, and events loaded before ``until``, into a stored feature table."""
    src = read_sources(spark, source_dir, ("stays", "stay_outcomes", "lab_results", "vital_signs"))
    return merge_changes(spark, store_path, *src.values(), until)


def refresh_predictions_job(spark: SparkSession, source_dir: str, store_path: str,
                            report_path: str, replies_path: str, model: Callable[[str], str],
                            until: str | None = None) -> DataFrame:
    """Merges what changed into the store, then re-predicts only stays whose prompt changed."""
    features = merge_changes_job(spark, source_dir, store_path, until)
    src = read_sources(spark, source_dir, ("stays", "stay_outcomes"))
    labels = stay_labels(src["stays"], src["stay_outcomes"])
    return merge_report(spark, report_path, features, labels, model, replies_path)


__all__ = ["bucket_of", "build_store", "read_store_features", "merge_changes", "merge_events", "build_report",
           "merge_report"]
