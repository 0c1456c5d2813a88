"""Record payloads: rows to JSON or CSV text and JSON text back to rows.

All three are column expressions (``to_json``, ``from_json``, ``concat``),
evaluated per row inside Spark with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.numeric import plain_decimal_text


def records_to_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A JSON array holding the row as one object, keys in column order.

    Null values are written as JSON null rather than omitted.
    """
    cols = list(columns or df.columns)
    return F.to_json(F.array(F.struct(*cols)), {"ignoreNullFields": "false"})


def records_from_json(df: DataFrame, payload_col: str, schema: T.StructType,
                      keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per object in each payload.

    A payload may be an array of objects or a lone object (one row); blank
    text, null or an empty array give no rows. Unparseable payloads give no
    rows either; :func:`load_payloads` keeps them. ``keep`` carries other input columns onto each output row.
    """
    parsed = F.from_json(F.col(payload_col), T.ArrayType(schema))
    exploded = df.select(*keep, F.explode(parsed).alias("__record"))
    return exploded.select(*keep, *[F.col(f"__record.{f.name}").alias(f.name) for f in schema.fields])


def payload_status(payload: Column) -> Column:
    """``loaded``, ``empty`` or ``unreadable``.

    A payload is loaded if it is strict JSON for one object or a list of objects, and
    empty if it is null, white space or an empty list.
    """
    parsed = F.try_parse_json(payload)
    kind = F.schema_of_variant(parsed)
    items = F.try_variant_get(parsed, "$", "array<variant>")
    objects = F.forall(items, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    return (F.when(payload.isNull() | payload.rlike(r"^\s*$") | (F.size(items) == 0), "empty")
            .when(kind.startswith("OBJECT") | (kind.startswith("ARRAY") & objects), "loaded").otherwise("unreadable"))


def load_payloads(payloads: DataFrame, path: str, schema: T.StructType, key: str,
                  payload_col: str = "payload") -> DataFrame:
    """Loads a column of JSON payloads into typed rows and reports on each: ``key, status, records, answer``.

    The rows are written to ``path/records``. Unreadable payloads never fail the job: they
    are written with their key to ``path/unreadable``, and ``answer`` holds their text.
    """
    spark, text = payloads.sparkSession, F.col(payload_col)
    (payloads.select(key, payload_status(text).alias("status"), text.alias("answer"))
     .withColumn("found", F.when(F.col("status") == "loaded", F.from_json("answer", T.ArrayType(schema))))
     .write.parquet(f"{path}/parsed"))
    parsed = spark.read.parquet(f"{path}/parsed")
    parsed.select(F.inline("found")).write.parquet(f"{path}/records")
    parsed.where("status = 'unreadable'").select(key, "answer").write.parquet(f"{path}/unreadable")
    return parsed.select(key, "status", F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("records"),
                         F.when(F.col("status") == "unreadable", F.col("answer")).alias("answer"))


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One value as CSV text: digits, plain decimals, True/False, quoted text, '' for null."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        text = plain_decimal_text(c)
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(data_type, T.StringType):
        needs_quotes = c.rlike('[,"\r\n]')
        text = F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')),
                                             F.lit('"'))).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def records_to_csv_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A header line of column names and one data line, each ending in a line feed."""
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    header = ",".join(cols) + "\n"
    values = F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in cols])
    return F.concat(F.lit(header), values, F.lit("\n"))
