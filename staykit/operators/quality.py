"""Data-quality measures of the raw feeds: orphans, redeliveries, lateness, lab names.

Each measure is one or two aggregations keyed so that partial aggregation
shrinks the data before any shuffle; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.functions.text import fold_name
from staykit.sources.schemas import KEY


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(stays: DataFrame, sources: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per source: rows and distinct ids naming a stay absent from the entity table.

    Each source is first counted per id (combining map-side), then anti-joined
    with the stay ids, so the join sees one row per id rather than every row.
    Null ids are not orphans. Every source gets a row, with zeros if clean.
    """
    stay_keys = stays.select(key).distinct()
    parts = []
    for name, df in sources.items():
        per_id = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(stay_keys, key, "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_stays"))
                     .select(F.lit(name).alias("source"), "orphan_rows", "orphan_stays"))
    return _union_all(parts)


def redelivery_measures(df: DataFrame, source: str, id_col: str,
                        loaded_col: str = "loadedat") -> DataFrame:
    """Rows, distinct ids, identical extra copies and ids loaded more than once.

    Relies on the feed's promise that rows equal in (id, load time) are
    identical copies, so distinct whole rows are distinct (id, load time)
    pairs and only two columns are shuffled, never whole rows.
    """
    per_load = df.groupBy(id_col, loaded_col).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_load.groupBy(id_col).agg(F.sum("copies").alias("rows"),
                                          F.count(F.lit(1)).alias("loads"))
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("loads"), F.lit(0)))
        .cast("long").alias("identical_extra"),
        F.count_if(F.col("loads") > 1).alias("later_ids"),
    ).select(F.lit(source).alias("source"), "rows", "distinct_ids", "identical_extra", "later_ids")


def _delay_seconds(loaded: Column, event: Column) -> Column:
    micros = F.unix_micros(loaded) - F.unix_micros(event)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def lateness_measures(df: DataFrame, source: str, event_col: str,
                      loaded_col: str = "loadedat", late_after_seconds: int = 3600) -> DataFrame:
    """Rows, rows loaded more than ``late_after_seconds`` after the event, and the largest delay."""
    micros = F.unix_micros(F.col(loaded_col)) - F.unix_micros(F.col(event_col))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(micros > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.max(_delay_seconds(F.col(loaded_col), F.col(event_col))).alias("max_delay_seconds"),
    ).select(F.lit(source).alias("source"), "rows", "late_rows", "max_delay_seconds")


def lab_name_catalog(labs: DataFrame, key: str = KEY, name_col: str = "labname") -> DataFrame:
    """Folded lab names with their rows, distinct stays and distinct raw spellings.

    First reduces to (name, spelling, stay) with counts, which collapses the
    feed to its distinct combinations map-side; the distinct counts then run
    over that much smaller table.
    """
    combos = (labs.select(fold_name(F.col(name_col)).alias("name"), F.col(name_col).alias("spelling"),
                          F.col(key))
              .groupBy("name", "spelling", key).agg(F.count(F.lit(1)).alias("n")))
    return combos.groupBy("name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct(key).alias("stays"),
        F.count_distinct("spelling").alias("spellings"),
    )


def lab_name_stay_estimates(labs: DataFrame, key: str = KEY, name_col: str = "labname",
                            relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct stays per folded lab name, with HyperLogLog++ sketches.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per
    name per task regardless of feed size. ``relative_sd`` of 0.01 keeps each
    estimate well within 10% of the exact count.
    """
    named = labs.select(fold_name(F.col(name_col)).alias("name"), F.col(key))
    return named.groupBy("name").agg(
        F.approx_count_distinct(key, rsd=relative_sd).alias("approx_stays"))
