"""A stay holding a third of an event feed: results stay exact and aggregation stays partial."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowcheck import assert_same_rows, duck
from staykit.operators.events import lab_state, vital_stats
from staykit.plans import feature_jobs as J


def _hot(df, share_of_rows: int = 2):
    """The feed plus copies of every other row re-keyed to one stay (made up for the test)."""
    hot = df.where(F.col("patientunitstayid") % share_of_rows == 0).withColumn(
        "patientunitstayid", F.lit(1).cast("long"))
    return df.unionByName(hot)


def test_hot_stay_lab_and_vital_summaries(spark, odd_dir, tmp_path):
    labs = _hot(spark.read.parquet(f"{odd_dir}/lab_results.parquet"))
    vitals = _hot(spark.read.parquet(f"{odd_dir}/vital_signs.parquet"))
    share = labs.where("patientunitstayid = 1").count() / labs.count()
    assert share > 0.25
    labs.write.parquet(str(tmp_path / "lab_results.parquet"))
    vitals.write.parquet(str(tmp_path / "vital_signs.parquet"))
    con = duck(str(tmp_path))
    assert_same_rows(lab_state(spark.read.parquet(str(tmp_path / "lab_results.parquet"))),
                     con.execute(J.LAB_SUMMARY_SQL).fetchall())
    got = vital_stats(spark.read.parquet(str(tmp_path / "vital_signs.parquet")))
    assert_same_rows(got, con.execute(J.VITAL_STATS_SQL).fetchall())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_max" in plan  # combined map-side before the shuffle


def test_hot_stay_reply_scoring(spark, odd_dir):
    from reply_rules import parse
    from staykit.operators.scoring import score_replies, stay_labels
    from staykit.plans.scoring_jobs import STAY_LABELS_SQL
    replies = spark.read.parquet(f"{odd_dir}/prediction_replies.parquet")
    hot = replies.where(F.col("replyid") % 2 == 0).withColumns(
        {"patientunitstayid": F.lit(200000003).cast("long"), "replyid": F.col("replyid") + 10**9})
    skewed = replies.unionByName(hot)
    labels = stay_labels(spark.read.parquet(f"{odd_dir}/stays.parquet"),
                         spark.read.parquet(f"{odd_dir}/stay_outcomes.parquet"))
    got = {r["replyid"]: r for r in score_replies(skewed, labels).collect()}
    truth = dict(duck(odd_dir).execute(STAY_LABELS_SQL).fetchall())
    assert len(got) == skewed.count()
    for r in skewed.select("replyid", "patientunitstayid", "reply").collect():
        parsed, predicted, factors, _ = parse(r["reply"])
        actual = truth.get(r["patientunitstayid"], "UNKNOWN")
        row = got[r["replyid"]]
        assert (row["parsed"], row["predicted"], list(row["key_factors"]), row["actual"],
                row["correct"]) == (parsed, predicted, factors, actual, predicted == actual)
