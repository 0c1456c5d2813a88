"""A uniform shuffle of a table into shards of exact sizes.

The table's Parquet files, one after the other, are a list of rows that is cut
into blocks. How many rows every block gives to every shard is drawn first, from the multivariate
hypergeometric distribution, so that row and column sums are exact. Each block
then permutes its rows and cuts them into pieces of those sizes, the pieces are
exchanged, and each shard permutes what it received. Every order of the rows is
equally likely.

A row's destination depends only on the seed, its block and its place in it. A
task that runs again after a lost executor sends its rows to the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.common import stored

# Rows of a block, and of the pieces of a shard that are permuted one by one.
# Blocks grow beyond 2,000 of them, which bounds the matrix of counts.
BLOCK_ROWS = 50_000
MOST_BLOCKS = 2_000
ROW_PLACE = ("_metadata.file_path as _file", "_metadata.row_index as _row")


def exchange_counts(block_rows: np.ndarray, piece_rows: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each block (row) gives to each piece (column), with exact sums."""
    rng = np.random.default_rng(seed)
    left = piece_rows.astype(np.int64).copy()
    counts = np.zeros((len(block_rows), len(left)), np.int64)
    for i, rows in enumerate(block_rows):
        counts[i] = rng.multivariate_hypergeometric(left, int(rows), method="marginals")
        left -= counts[i]
    return counts


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 11) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row. Repeated rows and nulls are dealt like
    any other row; an empty table stays empty. Existing columns named ``shard``
    or ``slot`` are replaced. A table that is not read from Parquet files is
    written once first, because a row's place in its file is its identity.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    if (files := _files(docs)) is None:
        docs = stored(docs, "shuffle-input")
        files = _files(docs)
    total = int(files["n"].sum())
    most = max(BLOCK_ROWS, -(-total // MOST_BLOCKS))
    files["_start"] = files["n"].cumsum() - files["n"]
    starts = spark.createDataFrame(files[["_file", "_start"]], "_file string, _start long")

    shard_rows = np.array([total // shards + (s < total % shards) for s in range(shards)])
    pieces = max(1, -(-int(shard_rows.max()) // most))
    sizes = np.clip(shard_rows[:, None] - np.arange(pieces) * most, 0, most).ravel()
    blocks = np.minimum(most, total - np.arange(0, total, most))
    given = spark.sparkContext.broadcast(exchange_counts(blocks, sizes, seed))

    @F.pandas_udf("int")
    def piece_of(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, dealt = -1, np.empty(0, np.int32)
        for place in places:
            place = place.to_numpy()
            out = np.empty(len(place), np.int32)
            for block in np.unique(place // most):
                if block != held:
                    held = block
                    dealt = np.repeat(np.arange(given.value.shape[1], dtype=np.int32), given.value[block])
                    np.random.default_rng([seed, block]).shuffle(dealt)
                here = place // most == block
                out[here] = dealt[place[here] - block * most]
            yield pd.Series(out)

    again = Window.partitionBy("_piece").orderBy(F.xxhash64(F.lit(seed), "_place"), "_place")
    return (docs.selectExpr("*", *ROW_PLACE).join(starts, "_file")
            .withColumn("_place", F.col("_start") + F.col("_row"))
            .withColumn("_piece", piece_of("_place"))
            .withColumn("_at", F.row_number().over(again) - 1)
            .select(*docs.columns, F.floor(F.col("_piece") / pieces).cast("int").alias("shard"),
                    ((F.col("_piece") % pieces).cast("long") * most + F.col("_at")).alias("slot")))


def _files(docs: DataFrame) -> pd.DataFrame | None:
    """Files and row counts of a table that is a plain read of Parquet files, else None."""
    try:
        rows = docs.selectExpr(*ROW_PLACE)
    except AnalysisException:
        return None
    files = rows.groupBy("_file").agg(F.count("*").alias("n"), F.max("_row").alias("last")).toPandas()
    whole = (files["n"] == files["last"] + 1).all()
    return files.sort_values("_file", ignore_index=True) if whole else None
