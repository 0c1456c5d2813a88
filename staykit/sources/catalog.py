"""Locating and reading the named sources of a job.

A source named ``x`` lives at ``<folder>/x.parquet`` (a file or a folder of
part files) or ``<folder>/x.csv`` for header CSV. All requested sources are
checked before any is read, and every missing one is reported in one error,
so a job never builds from an incomplete set.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.sources.csv_io import read_csv_table
from staykit.sources.schemas import SOURCE_SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv"}


class MissingSourcesError(FileNotFoundError):
    """Raised with the full list of requested sources that do not exist."""

    def __init__(self, missing: list[str], folder: str):
        self.missing = missing
        self.folder = folder
        super().__init__(f"missing sources in {folder}: {', '.join(missing)}")


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system; other errors are raised."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def missing_sources(spark: SparkSession, folder: str, names: Iterable[str],
                    fmt: str = "parquet") -> list[str]:
    return [n for n in names if not path_exists(spark, source_path(folder, n, fmt))]


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Reads one source with its declared schema.

    Turn ``multi_line`` off for CSV without line breaks inside fields, so that large files are split.
    """
    schema = SOURCE_SCHEMAS[name]
    path = source_path(folder, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, schema, multi_line)
    return spark.read.schema(schema).parquet(path)


def read_sources(spark: SparkSession, folder: str, names: Iterable[str],
                 fmt: str = "parquet", multi_line: bool = True) -> dict[str, DataFrame]:
    """Reads every named source, or raises one error listing all missing ones."""
    names = list(names)
    missing = missing_sources(spark, folder, names, fmt)
    if missing:
        raise MissingSourcesError(missing, folder)
    return {n: read_source(spark, folder, n, fmt, multi_line) for n in names}


def source_inventory(spark: SparkSession, folder: str, names: Iterable[str],
                     fmt: str = "parquet") -> DataFrame:
    """One row per requested source: whether it exists and how many rows it reads.

    Row counts are computed by Spark over each present source (one global
    aggregate each, unioned); an absent source has a null count.
    """
    names = list(names)
    missing = set(missing_sources(spark, folder, names, fmt))
    parts = []
    for n in names:
        if n in missing:
            parts.append(spark.range(1).select(F.lit(n).alias("source"), F.lit(False).alias("present"),
                                               F.lit(None).cast("long").alias("rows")))
        else:
            parts.append(read_source(spark, folder, n, fmt).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(n).alias("source"), F.lit(True).alias("present"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
