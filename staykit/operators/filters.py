"""Typed one-column filters, table description and head.

A filter request is ``(column, operator, value)``. The request is checked
and its literal converted to the column's type on the driver; the result is
one Spark ``Column`` predicate, so the filter is pushed down like any other.

Checks, in order, each with an error code:

* ``unknown_column``      the column is not exactly (case-sensitively) a column
* ``not_a_list``          ``in`` with a value that is not a list
* ``bad_value``           the literal cannot be converted (all but ``in`` and ``contains``)
* ``contains_needs_text`` ``contains`` with a non-string pattern
* ``unknown_operator``    not one of ``== != > < >= <= contains in``
* ``bad_pattern``         ``contains`` with an invalid regular expression

Conversion: integer columns take ints, truncate floats, and parse strings of
optionally signed digits (any script, spaces trimmed); float columns take
any number or numeric string; boolean columns read strings as true only
for 'true', '1' or 'yes' (lower-cased) and anything else by truthiness;
string columns take the value's text, with null as 'None'. ``contains`` is a
case-sensitive unanchored regex over the column as text; ``in`` compares the
unconverted elements by value. Null cells never match.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPARISONS = ("==", "!=", ">", "<", ">=", "<=")
OPERATORS = COMPARISONS + ("contains", "in")

LARGEST_INTEGER = 2 ** 63 - 1

_SIGNED_DIGITS = re.compile(r"[+-]?\d+")


class FilterError(ValueError):
    """A filter request that cannot be answered; ``code`` names the failed check."""

    def __init__(self, code: str, message: str):
        self.code = code
        super().__init__(f"{code}: {message}")


def _is_integer_type(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _is_float_type(t: T.DataType) -> bool:
    return isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType))


def coerce_literal(data_type: T.DataType, value: Any) -> Any:
    """Converts a request literal to a column type, or raises ``bad_value``."""
    try:
        if _is_integer_type(data_type):
            if isinstance(value, bool):
                return int(value)
            if isinstance(value, int):
                return value
            if isinstance(value, float):
                if not math.isfinite(value):
                    raise ValueError("not a finite number")
                return int(value)
            if isinstance(value, str) and _SIGNED_DIGITS.fullmatch(value.strip()):
                return int(value.strip())
            raise ValueError("not an integer")
        if _is_float_type(data_type):
            if isinstance(value, (int, float, str)):
                return float(value)
            raise ValueError("not a number")
        if isinstance(data_type, T.BooleanType):
            if isinstance(value, str):
                return value.lower() in ("true", "1", "yes")
            return bool(value)
        if isinstance(data_type, T.StringType):
            return value if isinstance(value, str) else str(value)
    except (TypeError, ValueError, OverflowError) as e:
        raise FilterError("bad_value", f"cannot convert {value!r} to {data_type.simpleString()}: {e}")
    return value


def _in_elements(data_type: T.DataType, values: Sequence[Any]) -> list[Any]:
    """The list elements that can equal a value of the column's type."""
    out: list[Any] = []
    for v in values:
        if v is None:
            continue
        if _is_integer_type(data_type):
            if isinstance(v, bool):
                continue
            if isinstance(v, float) and math.isfinite(v) and v == int(v):
                v = int(v)
            if isinstance(v, int) and abs(v) <= LARGEST_INTEGER:
                out.append(v)
        elif _is_float_type(data_type):
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                try:
                    out.append(float(v))
                except OverflowError:  # beyond every double, so equal to none
                    continue
        elif isinstance(data_type, T.BooleanType):
            if isinstance(v, bool):
                out.append(v)
        elif isinstance(data_type, T.StringType):
            if isinstance(v, str):
                out.append(v)
        else:
            out.append(v)
    return out


def check_pattern(spark: SparkSession | None, pattern: str) -> None:
    """Raises ``bad_pattern`` when Spark's (Java) regex engine rejects the pattern."""
    try:
        if spark is not None:
            spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
            return
    except AttributeError:
        pass
    except Exception as e:
        raise FilterError("bad_pattern", f"invalid pattern {pattern!r}: {e}")
    try:
        re.compile(pattern)
    except re.error as e:
        raise FilterError("bad_pattern", f"invalid pattern {pattern!r}: {e}")


def filter_predicate(df: DataFrame, column: str, operator: str, value: Any) -> Column:
    """The checked, typed predicate for one request (raises :class:`FilterError`)."""
    if column not in df.columns:
        raise FilterError("unknown_column", f"column {column!r} not found")
    data_type = df.schema[column].dataType
    if operator == "in" and not isinstance(value, list):
        raise FilterError("not_a_list", "the 'in' operator needs a list value")
    if operator not in ("in", "contains"):
        value = coerce_literal(data_type, value)
    if operator == "contains" and not isinstance(value, str):
        raise FilterError("contains_needs_text", "the 'contains' operator needs a string pattern")
    if operator not in OPERATORS:
        raise FilterError("unknown_operator", f"unsupported operator {operator!r}")
    c = F.col(column)
    if operator == "contains":
        check_pattern(df.sparkSession, value)
        return c.cast("string").rlike(value)
    if operator == "in":
        elements = _in_elements(data_type, value)
        return c.isin(elements) if elements else F.lit(False)
    if _is_integer_type(data_type) and abs(value) > LARGEST_INTEGER:
        # Every cell is on the same side of such a number.
        return c.isNotNull() & F.lit(operator == "!=" or operator[0] == ("<" if value > 0 else ">"))
    lit = F.lit(value)
    return {"==": c == lit, "!=": c != lit, ">": c > lit, "<": c < lit,
            ">=": c >= lit, "<=": c <= lit}[operator]


def filter_rows(df: DataFrame, column: str, operator: str, value: Any) -> DataFrame:
    """Rows of ``df`` passing one typed filter request.

    For ``in``, a list of any length may also be given as a DataFrame, whose first column
    holds the values. It is joined, so none of it reaches the driver.
    """
    if operator == "in" and isinstance(value, DataFrame):
        if column not in df.columns:
            raise FilterError("unknown_column", f"column {column!r} not found")
        listed, data_type = value.schema.fields[0], df.schema[column].dataType
        if isinstance(data_type, T.NumericType) != isinstance(listed.dataType, T.NumericType) or (
                not isinstance(data_type, T.NumericType) and data_type != listed.dataType):
            return df.limit(0)  # values of another type equal none, as in a list
        elements = value.select(F.col(listed.name).alias("__listed"))
        return df.join(elements, F.col(column) == F.col("__listed"), "left_semi")
    return df.filter(filter_predicate(df, column, operator, value))


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, SQL type name and the row count.

    The row count is one global aggregate; the column rows are generated from
    the schema on that single row, with no join.
    """
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col("row_count").alias("row_count"))
        for i, f in enumerate(df.schema.fields)])))


def head(df: DataFrame, n: int, order_by: str | Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (planned as a top-k, not a full sort)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)


# ------------------------------------------------------------ batched requests

# Predicates evaluated per pass over the table; more requests take more passes.
PREDICATES_PER_PASS = 256


def compile_requests(df: DataFrame, requests: Sequence[tuple[int, str, str, str]]
                     ) -> tuple[list[tuple[int, Column]], list[tuple[int, str]]]:
    """Splits ``(requestid, column, operator, json_value)`` requests into predicates and errors."""
    predicates: list[tuple[int, Column]] = []
    errors: list[tuple[int, str]] = []
    for rid, column, operator, raw in requests:
        try:
            value = json.loads(raw)
        except (TypeError, ValueError):
            errors.append((rid, "bad_value"))
            continue
        try:
            predicates.append((rid, filter_predicate(df, column, operator, value)))
        except FilterError as e:
            errors.append((rid, e.code))
    return predicates, errors


def answer_requests(table: DataFrame, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Answers every stored filter request against ``table``.

    A valid request gives ``requestid`` and ``columns`` of each matching row, or one
    row with only its id when nothing matches; an invalid one gives one row with
    its error code. Requests are query definitions, so they are read on the driver
    and compiled to predicates; the table itself is scanned by Spark, with all
    predicates of a pass evaluated in one projection and the matching request
    ids exploded per row. ``table`` should be materialised (written or
    checkpointed), since it is read once per pass plus once for match counts.
    """
    spark = table.sparkSession
    rows = [(r["requestid"], r["columnname"], r["operator"], r["value"])
            for r in requests.select("requestid", "columnname", "operator", "value").collect()]
    predicates, errors = compile_requests(table, rows)
    parts: list[DataFrame] = []
    for start in range(0, len(predicates), PREDICATES_PER_PASS):
        chunk = predicates[start:start + PREDICATES_PER_PASS]
        hits = F.filter(F.array(*[F.when(p, F.lit(rid).cast("long")) for rid, p in chunk]),
                        lambda x: x.isNotNull())
        parts.append(table.select(F.explode(hits).alias("requestid"), *columns))
    if predicates:
        counts = table.agg(*[F.count_if(p).alias(f"r{i}") for i, (_, p) in enumerate(predicates)]).first()
        empty = [(rid, None) for i, (rid, _) in enumerate(predicates) if counts[f"r{i}"] == 0]
    else:
        empty = []
    out = spark.createDataFrame(errors + empty, "requestid long, error string")
    for p in parts:
        out = out.unionByName(p, allowMissingColumns=True)
    missing = {c: F.lit(None).cast(table.schema[c].dataType) for c in columns if c not in out.columns}
    return out.withColumns(missing).select("requestid", *columns, "error")
