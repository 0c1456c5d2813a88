"""The stored feature table: merges count every event once, whatever is run again or stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowcheck import normalised
from staykit.operators.filters import filter_rows
from staykit.plans import upsert
from staykit.plans.features import build_stay_features
from staykit.sources.catalog import read_sources
from staykit.sources.schemas import FEATURE_COLUMNS
from staykit.streaming import features_stream
from staykit.streaming.features_stream import initialise_store

OUTCOMES = ("actualicumortality", "actualiculos", "expired")
EARLY, MIDDLE = "2025-03-01T00:00:00Z", "2025-09-01T00:00:00Z"


@pytest.fixture(scope="module")
def src(spark, small_dir):
    names = ("stays", "stay_outcomes", "severity_vars", "lab_results", "vital_signs")
    return read_sources(spark, small_dir, names)


def _before(events, end):
    return events.where(F.col("loadedat") < F.lit(end).cast("timestamp"))


def _build(spark, src, path, end, n_buckets=4):
    return upsert.build_store(spark, path, src["stays"], src["stay_outcomes"], _before(src["lab_results"], end),
                              _before(src["vital_signs"], end), end, n_buckets)


def _rows(features):
    return normalised(features.select(*[c for c in FEATURE_COLUMNS if c not in OUTCOMES]).collect())


@pytest.fixture(scope="module")
def expected(src):
    return _rows(build_stay_features(**src))


def test_open_ended_merges_leave_room_for_later_events(spark, src, expected, tmp_path):
    path = str(tmp_path / "store")
    _build(spark, src, path, EARLY)
    upsert.merge_events(spark, path, _before(src["lab_results"], MIDDLE), _before(src["vital_signs"], MIDDLE), EARLY)
    merged = upsert.merge_events(spark, path, src["lab_results"], src["vital_signs"], EARLY)  # the windows overlap
    assert _rows(merged) == expected
    assert _rows(upsert.merge_events(spark, path, src["lab_results"], src["vital_signs"], EARLY)) == expected


@pytest.fixture(scope="module")
def earlier(spark, src):
    """Stays before some came, some were corrected and some withdrawn; the ones that will go are alone in their bucket."""
    gone = spark.createDataFrame([(10 ** 12 + i,) for i in range(9)], "patientunitstayid long")
    known = src["stays"].where("patientunitstayid % 3 <> 0").withColumn(
        "age", F.when(F.col("patientunitstayid") % 2 == 1, F.col("age")))
    return known.unionByName(gone, allowMissingColumns=True)


@pytest.mark.parametrize("n_buckets", [4, 64])
def test_new_corrected_and_withdrawn_stays_are_merged(spark, src, tmp_path, monkeypatch, earlier, n_buckets):
    path, now = str(tmp_path / "store"), list(src.values())
    if n_buckets == 64:  # few stays to a bucket, so that some buckets become empty
        earlier = earlier.where("patientunitstayid % 10 < 2 or age is null")
        now[0] = now[0].where("patientunitstayid % 10 < 2")
    want = normalised(build_stay_features(*now).collect())
    upsert.build_store(spark, path, earlier, src["stay_outcomes"].where("recordedat < '2025-03-01'"),
                       _before(src["lab_results"], EARLY), _before(src["vital_signs"], EARLY), EARLY, n_buckets)
    sources = (now[0], now[1], src["lab_results"], src["vital_signs"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "_apply_rewrite", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.merge_changes(spark, path, *sources, until=MIDDLE)
    assert normalised(upsert.merge_changes(spark, path, *sources).collect()) == want
    assert normalised(upsert.merge_changes(spark, path, *sources).collect()) == want


def test_streamed_store_takes_new_stays_with_their_earlier_events(spark, src, tmp_path, earlier):
    path = str(tmp_path / "store")
    initialise_store(spark, path, earlier, src["stay_outcomes"], 4)
    for batch, end in enumerate((EARLY, upsert.OPEN_END)):
        events = features_stream.event_partials(_before(src["lab_results"], end), _before(src["vital_signs"], end))
        features_stream.write_changes(features_stream.running_state(events), path, batch)
        features_stream.compact_changes(spark, path)
    for _ in range(2):
        features_stream.refresh_stays(spark, path, src["stays"], src["stay_outcomes"])
        got = features_stream.current_features(spark, path)
        assert normalised(got.collect()) == normalised(build_stay_features(**src).collect())


def test_rebuild_with_fewer_buckets_keeps_one_row_per_stay(spark, src, tmp_path):
    path = str(tmp_path / "store")
    _build(spark, src, path, EARLY, 8)
    assert _build(spark, src, path, EARLY, 2).count() == src["stays"].count()


def test_stop_while_buckets_are_replaced(spark, src, expected, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    _build(spark, src, path, EARLY)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "_apply_rewrite", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.merge_events(spark, path, src["lab_results"], src["vital_signs"], EARLY)
    assert _rows(upsert.merge_events(spark, path, src["lab_results"], src["vital_signs"], EARLY)) == expected


def test_compaction_notes_the_changes_it_folded(spark, src, expected, tmp_path):
    path = str(tmp_path / "store")
    initialise_store(spark, path, src["stays"], src["stay_outcomes"], 4)
    assert features_stream.folded_through(spark, path) == -1
    for batch, end in enumerate((EARLY, MIDDLE, upsert.OPEN_END)):
        events = features_stream.event_partials(_before(src["lab_results"], end), _before(src["vital_signs"], end))
        features_stream.write_changes(features_stream.running_state(events), path, batch)
        now = _rows(features_stream.current_features(spark, path))
        features_stream.compact_changes(spark, path)
        assert features_stream.folded_through(spark, path) == batch
        assert features_stream.pending_changes(spark, path, spark.read.parquet(path)).count() == 0
        assert _rows(upsert.read_store_features(spark, path)) == now
    assert now == expected


def test_unreadable_store_raises_and_is_left_alone(spark, src, tmp_path):
    path = tmp_path / "store"
    os.makedirs(path)
    (path / "part-0.parquet").write_bytes(b"made-up bytes that are no Parquet file")
    initialise_store(spark, str(path), src["stays"], src["stay_outcomes"])
    assert [p.name for p in path.iterdir()] == ["part-0.parquet"]
    with pytest.raises(Exception):
        upsert.merge_events(spark, str(path), src["lab_results"], src["vital_signs"], EARLY)


@pytest.mark.parametrize("operator, value, n", [
    ("==", 10 ** 20, 0), ("!=", 10 ** 20, 2), ("<", 1e300, 2), (">", 1e300, 0), (">", -10 ** 20, 2),
    ("in", [10 ** 400, 80], 1)])
def test_numbers_beyond_the_column(spark, operator, value, n):
    df = spark.createDataFrame([(80, 80.0), (7, 7.0), (None, None)], "age long, weight double")
    assert filter_rows(df, "age", operator, value).count() == n
    if operator == "in":
        assert filter_rows(df, "weight", operator, value).count() == n
