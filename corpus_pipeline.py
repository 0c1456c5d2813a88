"""From raw documents to training shards, in five stages.

Texts that do not read like prose go, then all but one of each group of near
duplicates, then documents that contain a benchmark item. What is left is mixed to
the sources' target weights and shuffled into shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it. All stages but the last keep the columns of
``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import decontamination, mixing, near_duplicates, quality, sharding
from staykit.llm.common import free_names, read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    (verdict,) = free_names(docs, "quality")
    return docs.withColumn(verdict, quality.quality_of(docs)).where(F.col(verdict)["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it, in uniform order."""
    return sharding.shuffle_into_shards(docs, 40)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
