"""Level shifts in a stay's readings: the split into steady stretches with the lowest cost.

A split costs the squared distances of its points from their stretch's mean, plus a
penalty for each stretch. Dynamic programming over the possible last stretches finds
the best one. A start that is already worse than the best split up to a point, without
another penalty, can never win again and is dropped, so stretches stay cheap to compare.

Readings are first averaged for each time, so a stay has at most one point for every
time step of its length, however many rows its monitor sent. Most stays have few points:
those are split many at a time, as a call for each would take longer than the search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.functions.numeric import finite_or_null
from staykit.operators.dedup import latest_per_group
from staykit.sources.schemas import KEY

# Stays of up to so many points are split together, many at a time.
SHORT = 100


def best_split(values: np.ndarray, penalty: float) -> list[int]:
    """The starts of the stretches of the cheapest split, in order."""
    values = values - values.mean()
    sums = np.append(0.0, np.cumsum(values))
    squares = np.append(0.0, np.cumsum(values ** 2))
    cost, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    starts = np.zeros(0, np.int64)
    for end in range(1, len(values) + 1):
        starts = np.append(starts, end - 1)
        upto = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        best = int(upto.argmin())
        cost[end], last[end] = upto[best] + penalty, starts[best]
        starts = starts[upto <= cost[end]]
    found, end = [], len(values)
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def short_splits(values: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Marks the first points of the stretches of many short stays at once; ``sizes`` are their points in ``values``."""
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    real = np.arange(sizes[0]) < sizes[:, None]
    table = np.zeros(real.shape)
    table[real] = values[(begin[:, None] + np.arange(sizes[0]))[real]]
    table = np.where(real, table - (table.sum(axis=1) / sizes)[:, None], 0.0)
    sums, squares = (np.pad(np.cumsum(t, axis=1), ((0, 0), (1, 0))) for t in (table, table ** 2))
    cost, last = np.zeros(sums.shape), np.zeros(sums.shape, np.int64)
    for end in range(1, sizes[0] + 1):
        n = int(np.searchsorted(-sizes, -end, side="right"))  # stays that long
        upto = (cost[:n, :end] + squares[:n, end, None] - squares[:n, :end]
                - (sums[:n, end, None] - sums[:n, :end]) ** 2 / np.arange(end, 0, -1))
        last[:n, end] = upto.argmin(axis=1)
        cost[:n, end] = upto.min(axis=1) + penalty
    first, end, left = np.zeros(len(values), bool), sizes.copy(), np.arange(len(sizes))
    while len(left):
        end[left] = last[left, end[left]]
        first[begin[left] + end[left]] = True
        left = left[end[left] > 0]
    return first


def _stretches(rows: pa.Table, key: str, penalty: float) -> pa.RecordBatch:
    """The stretches of whole stays, whose points are in order."""
    rows = rows.combine_chunks()
    stay, offset, values = rows[key], rows["observationoffset"], rows["value"].to_numpy()
    begin = np.append(0, _changes(stay) + 1)
    sizes = np.diff(np.append(begin, len(values)))
    short = sizes <= SHORT
    first = np.zeros(len(values), bool)
    if short.any():
        within = np.repeat(short, sizes)
        first[within] = short_splits(values[within], sizes[short], penalty)
    for start, size in zip(begin[~short], sizes[~short]):
        first[start + np.array(best_split(values[start:start + size], penalty))] = True
    starts = np.flatnonzero(first)
    points = np.diff(np.append(starts, len(values)))
    before = np.searchsorted(starts, begin)  # stretches of earlier stays
    position = np.arange(len(starts)) - np.repeat(before, np.diff(np.append(before, len(starts)))) + 1
    table = pa.table({key: stay.take(pa.array(starts)), "position": position, "start_offset": offset.take(pa.array(starts)),
                      "end_offset": offset.take(pa.array(starts + points - 1)), "points": points,
                      "level": np.add.reduceat(values, starts) / points})
    return table.combine_chunks().to_batches()[0]


def _changes(stay: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Places of the last row of each stay but the final one; null is a stay of its own."""
    ids, missing = stay.fill_null(0).to_numpy(), stay.is_null().to_numpy()
    return np.flatnonzero((ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1]))


def level_shifts(vitals: DataFrame, measure: str = "heartrate", penalty: float = 1000.0, key: str = KEY) -> DataFrame:
    """``key, position, start_offset, end_offset, points, level``: one row for each steady stretch of a stay.

    Of a reading delivered again the latest version counts. Null, NaN and infinite values
    are passed over; a stay without others has no row.
    """
    readings = latest_per_group(vitals.select("vitalperiodicid", "loadedat", key, "observationoffset", measure),
                                ["vitalperiodicid"], ["loadedat"])
    points = (readings.withColumn("value", finite_or_null(F.col(measure))).where("value is not null")
              .groupBy(key, "observationoffset").agg(F.avg("value").alias("value")))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # points of a stay that may go on in the next batch
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if not batch.num_rows or (len(held) > 1 and held[0][key][0] == batch.column(key)[-1]):
                continue
            rows = pa.concat_tables(held)
            cuts = _changes(rows[key])
            if len(cuts):
                yield _stretches(rows.slice(0, cuts[-1] + 1), key, penalty)
                held = [rows.slice(cuts[-1] + 1)]
        if held and (rows := pa.concat_tables(held)).num_rows:
            yield _stretches(rows, key, penalty)

    return (points.select(F.col(key).cast("long"), F.col("observationoffset").cast("long"), "value")
            .repartition(key).sortWithinPartitions(key, F.asc_nulls_last("observationoffset"))
            .mapInArrow(split, f"{key} long, position long, start_offset long, end_offset long, points long, level double"))
