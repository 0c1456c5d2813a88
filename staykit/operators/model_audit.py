"""Audits of text models: against the clinical severity score, and for invented reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.replies import EXPIRED, SURVIVED
from staykit.functions.text import contains_keyword, keyword_flag
from staykit.operators.events import lab_state
from staykit.operators.ranks import sums_below
from staykit.operators.scoring import latest_replies, parse_replies
from staykit.sources.schemas import CRITICAL_LABS, KEY


def scored_outcomes(outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, score, died)`` of each stay's latest outcome row that has both an outcome and a score."""
    usable = outcomes.where(F.col("actualicumortality").isNotNull() & F.col("predictedicumortality").between(0, 1))
    latest = F.max(F.struct("recordedat", F.col("predictedicumortality").alias("score"),
                            keyword_flag(F.col("actualicumortality"), "expired").alias("died")))
    return usable.groupBy(key).agg(latest.alias("o")).select(key, "o.score", "o.died")


def hospital_mortality_ratios(stays: DataFrame, outcomes: DataFrame, key: str = KEY) -> DataFrame:
    """Per hospital, its ICU deaths against the number that its patients' severity scores predict.

    Stays without a known outcome and a score don't count; a hospital without others has a null ratio.
    """
    known = stays.select(key, "hospitalid").join(scored_outcomes(outcomes, key), key, "left")
    totals = known.groupBy("hospitalid").agg(
        F.count("score").alias("stays"), F.count_if("died").alias("deaths"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("expected"))
    return totals.withColumn("ratio", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")))


def models_against_severity_score(replies: DataFrame, stays: DataFrame, outcomes: DataFrame,
                                  key: str = KEY) -> DataFrame:
    """Per model, how well it and the severity score rank deaths above survivors on the same stays.

    Both figures are areas under the ROC curve: the share of pairs of a death and
    a survivor in which the death ranks higher, equal ranks counting half. They
    come from the counts below each distinct rank, so no pair is ever formed.
    """
    truth = scored_outcomes(outcomes, key).join(stays.select(key), key, "left_semi")
    predicted = parse_replies(latest_replies(replies, key)).select(
        key, "model", F.when(F.col("predicted") == EXPIRED, 1.0).when(F.col("predicted") == SURVIVED, 0.0)
        .otherwise(0.5).alias("rank"))
    died = F.col("died").cast("long")
    ranked = predicted.join(truth, key).select(
        "model", died.alias("deaths"), (1 - died).alias("survivors"),
        F.inline(F.array(F.struct(F.lit("model").alias("by"), F.col("rank").alias("value")),
                         F.struct(F.lit("score").alias("by"), F.col("score").alias("value")))))
    deaths, survivors = F.sum("deaths"), F.sum("survivors")
    won = F.sum(F.col("deaths") * (F.col("survivors_below") + F.col("survivors") / 2))
    areas = (sums_below(ranked, ["model", "by"], "value", ["deaths", "survivors"]).groupBy("model", "by")
             .agg((deaths + survivors).alias("stays"), deaths.alias("deaths"),
                  F.when((deaths > 0) & (survivors > 0), won / deaths / survivors).alias("auc")))
    per_model = areas.groupBy("model").agg(
        F.max("stays").alias("stays"), F.max("deaths").alias("deaths"),
        *[F.max(F.when(F.col("by") == by, F.col("auc"))).alias(f"{by}_auc") for by in ("model", "score")])
    return replies.select("model").distinct().join(per_model, "model", "left").fillna(0, ["stays", "deaths"])


def unsupported_factors(replies: DataFrame, labs: DataFrame, key: str = KEY,
                        tests: Sequence[str] = CRITICAL_LABS) -> DataFrame:
    """Replies that cite a lab test as a key factor although the stay has no such result.

    One row per reply and test, however many factors cite it. Letter case does
    not matter; the stay is the one the prompt was about, not the id in the reply.
    """
    parsed = parse_replies(replies)
    cited = F.filter(F.array(*[
        F.when(F.exists("key_factors", lambda f: contains_keyword(f, t)), F.lit(t)) for t in tests]),
        lambda t: t.isNotNull())
    citing = parsed.select("replyid", key, "model", cited.alias("cited")).where(F.size("cited") > 0)
    known = lab_state(labs, key, keywords=tests).select(key, F.array_compact(F.array(*[
        F.when(F.col(f"has_{t}"), F.lit(t)) for t in tests])).alias("known"))
    missing = F.array_except("cited", F.coalesce("known", F.array().cast("array<string>")))
    return citing.join(known, key, "left").select("replyid", F.explode(missing).alias("test"), key, "model")
