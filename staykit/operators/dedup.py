"""Choosing one row per key.

Both operators are single aggregations keyed on the group, so Spark combines
map-side before the shuffle and a hot key costs one row per task, not one
row per copy. Because the result is an aggregate, the optimizer knows the key
is unique and can drop an unused left join to it altogether.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def one_row_per_key(df: DataFrame, keys: str | Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Keeps one whole row for each key.

    The row kept is the smallest by the remaining columns in order (nulls
    first), so the choice is deterministic and every output row occurs in the
    input. ``columns`` limits the carried columns; they always come from one
    input row together. Null keys form their own group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in (columns or df.columns) if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias(_ROW))
    return picked.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in rest])


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keeps, for each group, the row that is largest by ``order`` (compared in turn).

    Ties on every ``order`` column are broken by the remaining columns, so the
    result is deterministic. Rows with null ``order`` values rank lowest.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])
    picked = df.groupBy(*keys).agg(F.max(ranked).alias(_ROW))
    out_cols = [c for c in (columns or df.columns) if c not in keys]
    return picked.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in out_cols])
