"""Mixing sources to target weights by repeating or thinning their documents.

Word counts are added up per source, every source gets a target, and
``target / words`` is the rate at which its documents are taken: each document
``floor(rate)`` times, and once more with a probability equal to the fraction.
The chance comes from a hash of the document and a seed, so reruns agree and
no state is shared between tasks. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.common import WORD, free_names, stored

CYCLE = (5, 2, 1)


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``source, weight``: the cycle's weights dealt to sources by code point, null last.

    ``sources`` holds one row per source; only those few rows are ordered.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for ``source, source_size`` rows.

    ``share`` of all words is divided by weight. A target stops at ``most``
    times its source's size; what that frees is divided again by weight among
    the others until none is above. Sources are ordered by the level at which
    they reach their limit, so one running sum finds the final level.
    """
    limit = F.col("source_size") * F.lit(most)
    known = (sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").drop(weights["source"])
             .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    everything = Window.partitionBy(F.lit(0))
    filled = everything.orderBy(F.col("full_at").asc(), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    levels = (known.withColumn("full_at", F.when(F.col("weight") > 0, limit / F.col("weight"))
                               .otherwise(F.lit(float("inf"))))
              .withColumn("given", F.coalesce(F.sum(limit).over(filled), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
              .withColumn("level", F.when(F.col("open_weight") > 0,
                                          (F.col("wanted") - F.col("given")) / F.col("open_weight"))))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("weight") > 0, F.least(
        limit, F.coalesce(F.col("weight") * level, limit))).otherwise(F.lit(0.0)).alias("target"))


def chance(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, source, size`` of every row, written once; ``size`` is 0 for null."""
    return stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "word-counts")


def source_rates(counts: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """``source, source_size, target, rate`` from ``source, size`` rows, one row per source."""
    sizes = counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weights = cycled_weights(sizes.select("source"))
    return source_targets(sizes, weights, share, most).withColumn("rate", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))


def _copies(seed: int, doc_id: str, text_key: str, rate: str) -> Column:
    extra = chance(seed, doc_id, text_key) < F.col(rate) - F.floor(rate)
    return F.floor(rate) + extra.cast("long")


def source_mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0,
               seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, text_key, source, size, source_size, target, copies``, one
    row per row of ``docs``. ``size`` counts words, 0 for null; null is a source
    of its own. A source without words is taken 0 times. Equal rows are taken
    equally often. ``weights`` (``source, weight``) defaults to the 5, 2, 1
    cycle over all sources; a source missing from it has weight 0.
    """
    counts = word_counts(docs)
    rates = source_rates(counts, weights, share, most).withColumnRenamed("source", "_source")
    return counts.join(rates, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_key", "source", "size", "source_size", "target",
        _copies(seed, "doc_id", "text_key", "rate").alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most: float = 2.0,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: ``docs`` with each row repeated as :func:`source_mix` decides."""
    rated, rate, key, copies, copy = free_names(docs, "rated_source", "rate", "text_key", "copies", "copy")
    rates = stored(source_rates(word_counts(docs), weights, share, most).select(
        F.col("source").alias(rated), F.col("rate").alias(rate)), "source-rates")
    return (docs.join(rates, F.col("source").eqNullSafe(F.col(rated)))
            .withColumn(key, F.xxhash64("text"))
            .withColumn(copies, _copies(seed, "doc_id", key, rate)).where(F.col(copies) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
            .select(*docs.columns))
