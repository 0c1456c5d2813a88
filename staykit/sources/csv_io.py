"""Header CSV as a table format, with lossless round trips.

Spark's CSV defaults trim spaces on write and escape quotes with a
backslash; both would corrupt text such as ' Male' or 'a "b", c'. These
options write RFC 4180 CSV (quotes doubled), keep spaces, write nulls as
empty fields and read multi-line fields back. Empty text is written as ""
and, since Spark would read that as null too, read through a marker that is
turned back into empty text, so nulls and empty text stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# What a quoted empty field ("") reads as before it is turned back into ''.
_EMPTY_MARK = "\u0000"


# Rows of a CSV file; a file with line breaks in its fields is read by one task.
ROWS_PER_FILE = 1_000_000


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a header CSV folder of files of bounded size."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   multi_line: bool = True) -> DataFrame:
    """Reads header CSV with a declared schema; never infers types.

    ``multi_line`` allows line breaks inside quoted fields; it reads each file
    in one task, as the files of :func:`write_csv_table` are sized for. Turn it off
    for large files from elsewhere that hold none, so that Spark can split them.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("emptyValue", _EMPTY_MARK)
          .option("multiLine", "true" if multi_line else "false")
          .option("mode", "FAILFAST")
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def export_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Saves a table as header CSV and reads it back with the same schema."""
    write_csv_table(df, path)
    return read_csv_table(df.sparkSession, path, df.schema)
