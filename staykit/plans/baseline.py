"""A trained mortality baseline over the prediction-safe features (Spark ML).

Logistic regression on the sixteen masked feature columns, with nulls
imputed and flagged, and gender folded and one-hot encoded. Training and
scoring are distributed (Spark ML aggregates gradients across partitions);
nothing is collected. The fitted pipeline and the scored stays are written.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.replies import EXPIRED, SURVIVED
from staykit.plans.features import build_stay_features
from staykit.session import work_folder
from staykit.sources.catalog import read_sources
from staykit.sources.schemas import CRITICAL_LABS, FEATURE_SOURCES, KEY, VITAL_MEASURES

NUMERIC_FEATURES = ("age", "admissionheight", "admissionweight", "lab_count",
                    *[f"{m}_{s}" for m in VITAL_MEASURES for s in ("mean", "max")])
FLAG_FEATURES = tuple(f"has_{k}" for k in CRITICAL_LABS)


def model_inputs(features: DataFrame, key: str = KEY) -> DataFrame:
    """Key, label inputs and model-ready columns (doubles, null flags, folded gender)."""
    folded = F.lower(F.trim(F.col("gender")))
    cols = [F.col(key), F.when(folded != "", folded).otherwise(F.lit("(missing)")).alias("gender_folded")]
    for c in NUMERIC_FEATURES:
        cols += [F.col(c).cast("double").alias(c),
                 F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    cols += [F.col(c).cast("double").alias(c) for c in FLAG_FEATURES]
    return features.select(*cols, F.col("expired").cast("double").alias("label"))


def baseline_pipeline(reg_param: float = 0.01) -> Pipeline:
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCol="gender_folded", outputCol="gender_index", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["gender_index"], outputCols=["gender_vec"], handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}_missing" for c in NUMERIC_FEATURES],
                                   *FLAG_FEATURES, "gender_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=reg_param, elasticNetParam=0.0),
    ])


def train_and_score(features: DataFrame, labelled_ids: DataFrame, train_filter,
                    key: str = KEY) -> tuple[PipelineModel, DataFrame]:
    """Fits on labelled stays passing ``train_filter`` and scores every stay."""
    inputs = model_inputs(features, key)
    train = inputs.where(train_filter).join(labelled_ids.select(key), key, "left_semi")
    model = baseline_pipeline().fit(train)
    scored = model.transform(inputs).select(
        key, vector_to_array("probability")[1].alias("probability"))
    return model, scored.withColumn(
        "predicted", F.when(F.col("probability") >= 0.5, F.lit(EXPIRED)).otherwise(F.lit(SURVIVED)))


def mortality_baseline(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Trains on odd stay ids with a known outcome, scores every stay, writes model and scores."""
    src = read_sources(spark, source_dir, FEATURE_SOURCES)
    features = build_stay_features(**src)
    out = output_dir or work_folder(spark, "mortality_baseline")
    features.write.mode("overwrite").parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    model, scored = train_and_score(features, src["stay_outcomes"], F.col(KEY) % 2 == 1)
    model.write().overwrite().save(f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
