"""How many rows each of a table of filter requests matches.

Requests and values are laid on one line: the distinct values of every column with their
row counts, and the requests' literals, which count no row. The line is cut into ranges
of about equal numbers of points. Running totals within a range, plus the totals of the
ranges before it, give the rows below each literal, and every comparison follows from
the rows below, at and above it. Neither requests nor values reach the driver, and
no request is compared with the values one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.session import work_folder


def _points(features: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """``columnname, value, rows``: the distinct cells and literals of each column."""
    cells = features.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columnname"), F.col(c).cast("double").alias("value")) for c in columns])))
    counted = cells.where("value is not null and not isnan(value)").groupBy("columnname", "value").agg(
        F.count("*").alias("rows"))
    asked = requests.select("columnname", F.col("literal").alias("value"), F.lit(0).cast("long").alias("rows")).distinct()
    return counted.unionByName(asked).groupBy("columnname", "value").agg(F.sum("rows").alias("rows"))


def count_matches(features: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """``requests`` with ``matches``: the rows of ``features`` for which the request holds.

    A request has ``columnname`` (one of the numeric ``columns``), ``operator`` (``==``,
    ``!=``, ``>``, ``<``, ``>=``, ``<=``) and ``literal``, a double. Null and NaN cells never
    match, and nothing matches a null or NaN literal, another column or another operator.
    """
    spark = features.sparkSession
    path = work_folder(spark, "request_points")
    (_points(features, requests.where(F.col("columnname").isin(columns) & F.col("literal").isNotNull() & ~F.isnan("literal")),
             columns)
     .repartitionByRange("columnname", "value").withColumn("range", F.spark_partition_id()).write.parquet(path))
    points = spark.read.parquet(path)

    earlier = Window.partitionBy("columnname").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("columnname")
    ranges = points.groupBy("columnname", "range").agg(F.sum("rows").alias("in_range")).select(
        "columnname", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_range").over(every).alias("total"))
    within = Window.partitionBy("columnname", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = (points.withColumn("below", F.coalesce(F.sum("rows").over(within), F.lit(0)))
              .join(ranges, ["columnname", "range"])
              .select("columnname", F.col("value").alias("literal"), F.col("rows").alias("equal"),
                      (F.col("below") + F.col("before")).alias("below"), "total"))
    op, below, equal, total = (F.col(c) for c in ("operator", "below", "equal", "total"))
    matches = (F.when(op == "==", equal).when(op == "!=", total - equal).when(op == "<", below)
               .when(op == "<=", below + equal).when(op == ">", total - below - equal).when(op == ">=", total - below))
    return (requests.join(placed, ["columnname", "literal"], "left")
            .select(*requests.columns, F.coalesce(matches, F.lit(0)).alias("matches")))
