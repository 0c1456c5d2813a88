"""Helpers shared by the corpus operators: words, written tables and row groups.

Texts travel to Python workers as UTF-8 bytes. A word is a run of characters
other than the six ASCII white-space characters, which is exactly what
``bytes.split()`` returns, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.session import work_folder

WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return text.split() if text else []


def as_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def stored(df: DataFrame, name: str, **options: object) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    Later steps then start from finished files: nothing upstream is computed
    twice, and an executor lost afterwards costs no recomputation.
    """
    path = work_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """The values of column ``slot``, from 0 to ``2 ** bits - 1``, as a bitmap of ``2 ** bits`` bits."""
    bitmap = np.zeros(max(4096, (1 << bits) // 8), np.uint8)
    place = F.col("slot") + 1  # bitmap parts hold the places 1 to 32768, 32769 to 65536 and so on
    for part in slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        bitmap[(part["part"] - 1) * 4096:part["part"] * 4096] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which ``slots`` are set in a bitmap."""
    slots = slots.astype(np.int64)
    return bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Groups of equal ``key`` from batches sorted by it, one group in memory at a time."""
    held: list[pa.RecordBatch] = []
    current: object = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)
