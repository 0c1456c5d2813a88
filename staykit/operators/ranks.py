"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.session import work_folder


def sums_below(rows: DataFrame, group: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Each group's distinct values with their sums, and as ``<sum>_below`` those of all smaller values.

    Few groups may hold all rows, so no task orders a whole group: equal values
    are summed first, then dealt into blocks by range. Running totals are taken
    inside the blocks, and each block adds the totals of the blocks before it.
    The blocks are written, since their bounds may move when they are computed again.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "ranks")
    (rows.groupBy(*group, value).agg(*[F.sum(s).alias(s) for s in sums])
     .repartitionByRange(*group, value).withColumn("_block", F.spark_partition_id()).write.parquet(path))
    blocks = spark.read.parquet(path)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (blocks.groupBy(*group, "_block").agg(*[F.sum(s).alias(s) for s in sums])
               .select(*group, "_block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_{s}") for s in sums]))
    return blocks.join(earlier, [*group, "_block"]).select(*group, value, *sums, *[
        (F.col(f"_{s}") + F.coalesce(F.sum(s).over(inside), F.lit(0))).alias(f"{s}_below") for s in sums])
