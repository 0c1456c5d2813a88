"""Outcome labels, reply scoring and the summaries built on them.

Labels: a stay in the entity table is ``EXPIRED`` when its chosen outcome row
says so (lower-cased mortality text contains 'expired'), else ``SURVIVED``
(a null or missing outcome included); any other id is ``UNKNOWN``.

Scoring a reply needs only its own text and its stay's label, so it is a
projection plus one join on the stay key. Summaries are single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.replies import EXPIRED, SURVIVED, UNKNOWN, parse_variant, prediction_variant
from staykit.functions.text import keyword_flag
from staykit.operators.dedup import latest_per_group
from staykit.plans.features import outcome_choice
from staykit.sources.schemas import KEY

_VARIANT = "__prediction"


def stay_labels(stays: DataFrame, outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, label)`` for every stay of the entity table: EXPIRED or SURVIVED."""
    said = outcome_choice(outcomes, key).select(
        key, keyword_flag(F.col("actualicumortality"), "expired").alias("__expired"))
    return (stays.select(key).distinct().join(said, key, "left")
            .select(key, F.when(F.col("__expired"), F.lit(EXPIRED))
                    .otherwise(F.lit(SURVIVED)).alias("label")))


def label_ids(ids: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Labels for arbitrary ids; ids without a stay get UNKNOWN."""
    return (ids.select(key).distinct().join(labels, key, "left")
            .select(key, F.coalesce(F.col("label"), F.lit(UNKNOWN)).alias("label")))


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Adds ``parsed``, ``predicted``, ``key_factors`` and ``known`` to each reply row."""
    with_v = replies.withColumn(_VARIANT, prediction_variant(F.col(reply_col)))
    p = parse_variant(F.col(_VARIANT))
    return with_v.withColumns({"parsed": p.parsed, "predicted": p.predicted,
                               "key_factors": p.key_factors, "known": p.known}).drop(_VARIANT)


def score_replies(replies: DataFrame, labels: DataFrame, key: str = KEY,
                  reply_col: str = "reply") -> DataFrame:
    """The scored report: one row per reply with its prediction, label and correctness.

    ``correct`` is exact, case-sensitive equality of predicted and actual;
    the id written inside a reply is never used.
    """
    parsed = parse_replies(replies, reply_col)
    joined = parsed.join(labels.select(key, F.col("label").alias("__label")), key, "left")
    actual = F.coalesce(F.col("__label"), F.lit(UNKNOWN))
    return joined.select(
        "replyid", key, "model", "attempt", "parsed", "predicted", "key_factors",
        actual.alias("actual"),
        (F.col("predicted") == actual).alias("correct"),
        F.array_join("key_factors", ", ").alias("factors_text"),
        F.substring(F.col(reply_col), 1, 150).alias("reply_preview"),
    )


def latest_replies(replies: DataFrame, key: str = KEY) -> DataFrame:
    """The reply that counts per (stay, model): highest attempt, then latest time, then id."""
    return latest_per_group(replies, [key, "model"], ["attempt", "repliedat", "replyid"],
                            columns=[key, "model", "replyid", "attempt", "repliedat", "reply"])


def accuracy_by_model(scored: DataFrame) -> DataFrame:
    """Per model: replies with a known outcome, how many were right, and their share."""
    known = F.col("actual") != F.lit(UNKNOWN)
    agg = scored.groupBy("model").agg(F.count_if(known).alias("scored"),
                                      F.count_if(known & F.col("correct")).alias("right"))
    return agg.select("model", "scored", "right",
                      F.when(F.col("scored") > 0,
                             F.col("right") / F.col("scored")).alias("accuracy"))


def confusion_by_model(scored: DataFrame) -> DataFrame:
    """Per model, counts of each (actual, predicted) pair that occurs."""
    return scored.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def parse_rate_by_model(parsed: DataFrame) -> DataFrame:
    """Per model: replies, parsed replies, replies with a prediction, and the parse share."""
    agg = parsed.groupBy("model").agg(F.count(F.lit(1)).alias("replies"),
                                      F.count_if("parsed").alias("parsed"),
                                      F.count_if("known").alias("known"))
    return agg.withColumn("parse_rate", F.col("parsed") / F.col("replies"))


def key_factor_counts(parsed: DataFrame) -> DataFrame:
    """Per (model, predicted, factor): how often parsed replies cite the factor.

    Factors are exploded per reply and counted with map-side combining, so a
    factor cited by most replies costs one row per task in the shuffle.
    """
    factors = parsed.where("parsed").select("model", "predicted",
                                            F.explode("key_factors").alias("factor"))
    return factors.groupBy("model", "predicted", "factor").agg(F.count(F.lit(1)).alias("n"))


def outcome_conflicts(outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """Stays whose outcome rows disagree on death, with row and death-row counts."""
    says_death = keyword_flag(F.col("actualicumortality"), "expired")
    agg = outcomes.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(says_death).alias("expired_rows"))
    return agg.where((F.col("expired_rows") > 0) & (F.col("expired_rows") < F.col("rows")))
