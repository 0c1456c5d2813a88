"""As-of joins that split long groups.

Events and queries of all groups are laid in order of group and time and cut into
ranges of about equal size, so a group with very many rows spans several ranges. A query
takes the largest value so far within its range, or from the earlier ranges of its group,
of which only one value each is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.session import work_folder


def largest_so_far(events: DataFrame, queries: DataFrame, groups: Sequence[str], at: str, value: str) -> DataFrame:
    """``queries`` with ``value``: the largest ``value`` of their group's events at or before ``at``, or null.

    ``value`` may be a struct, compared field by field. Null events are passed over.
    """
    spark, groups = queries.sparkSession, list(groups)
    path = work_folder(spark, "timelines")
    (events.where(F.col(value).isNotNull()).select(*groups, at, value, F.lit(False).alias("asks"))
     .unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
     .repartitionByRange(*groups, at).withColumn("range", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    within = Window.partitionBy(*groups, "range").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*groups, "range").agg(F.max(value).alias("in_range"))
              .select(*groups, "range", F.max("in_range").over(earlier).alias("before")))
    return (rows.withColumn("in_range", F.max(value).over(within)).where("asks").join(ranges, [*groups, "range"])
            .select(*queries.columns, F.greatest("in_range", "before").alias(value)))
