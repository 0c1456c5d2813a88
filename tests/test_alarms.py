"""Sustained vital alarms against plain Python, across restarts, late readings and corrections."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from random import Random

from pyspark.sql import functions as F

from staykit.sources.catalog import read_source
from staykit.sources.schemas import SOURCE_SCHEMAS
from staykit.streaming.alarms_stream import current_alarms, delivered_readings, run_alarm_streams, sustained_spells

KEY = "patientunitstayid"
ABNORMAL = {"heartrate": lambda v: v < 50 or v > 120, "systemicsystolic": lambda v: v < 90, "sao2": lambda v: v < 90}


def _expected(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r["loadedat"]):
        latest[r["vitalperiodicid"]] = r
    status = defaultdict(dict)
    for r in latest.values():
        for measure, abnormal in ABNORMAL.items():
            if r[measure] is not None and math.isfinite(r[measure]):
                times = status[r[KEY], measure]
                times[r["observationtime"]] = times.get(r["observationtime"], False) or abnormal(r[measure])
    found = set()
    for (stay, measure), times in status.items():
        spell = []
        for time, abnormal in [*sorted(times.items()), (None, False)]:
            if abnormal:
                spell.append(time)
                continue
            due = [t for t in spell if t - spell[0] >= timedelta(minutes=30)]
            if due:
                found.add((stay, measure, spell[0], due[0], spell[-1], len(spell)))
            spell = []
    return found


def _stream(spark, arrivals, folder):
    stream = spark.readStream.schema(SOURCE_SCHEMAS["vital_signs"]).option("maxFilesPerTrigger", 1).parquet(arrivals)
    run_alarm_streams(stream, f"{folder}/out", f"{folder}/check")
    rows = [tuple(r) for r in current_alarms(spark, f"{folder}/out").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alarms_equal_a_batch_computation_after_each_restart(spark, small_dir, tmp_path):
    vitals, arrivals = read_source(spark, small_dir, "vital_signs"), str(tmp_path / "arrivals")
    # Arrival in no order of time: the second start brings readings from between those of the first.
    for part in (0, 1):
        vitals.where(F.pmod(F.xxhash64("vitalperiodicid", "loadedat"), F.lit(2)) == part).coalesce(2).write.mode(
            "append").parquet(arrivals)
        expected = _expected(spark.read.parquet(arrivals).collect())
        assert expected and _stream(spark, arrivals, tmp_path) == expected


def test_late_and_corrected_readings_change_alarms(spark, tmp_path):
    midnight = datetime(2025, 3, 6, tzinfo=timezone.utc)
    schema, arrivals = SOURCE_SCHEMAS["vital_signs"], str(tmp_path / "arrivals")

    def deliver(loaded, *readings):
        """Readings of (id, stay, minutes from midnight, heart rate), made up for the test."""
        rows = [{"vitalperiodicid": i, KEY: stay, "observationoffset": 0, "heartrate": rate,
                 "observationtime": None if at is None else midnight + timedelta(minutes=at),
                 "loadedat": midnight + timedelta(days=loaded)} for i, stay, at, rate in readings]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(arrivals)
        delivered = [r for r in spark.read.parquet(arrivals).collect() if r["observationtime"]]
        got = _stream(spark, arrivals, tmp_path)
        utc = {(r[0], r[1], *(t.timestamp() for t in r[2:5]), r[5]) for r in got}
        assert utc == {(r[0], r[1], *(t.timestamp() for t in r[2:5]), r[5]) for r in _expected(delivered)}
        return {(r[0], r[5]) for r in got}

    # A spell across two weeks (counted from 1970) that reaches half an hour in the second; a short one; odd values.
    assert deliver(1, (1, 7, -20, 130.0), (2, 7, -5, 130.0), (3, 7, 5, 40.0), (4, 7, 10, 130.0), (5, 7, 40, 121.0),
                   (6, 8, 0, 130.0), (7, 8, 29, 130.0), (8, 8, 30, math.nan), (9, 8, 35, None), (10, 8, None, 1.0)) == {(7, 5)}
    # A late normal reading splits the spell; a repeated delivery changes nothing.
    assert deliver(2, (11, 7, 0, 80.0), (1, 7, -20, 130.0)) == {(7, 3)}
    # The normal reading turns out to be of the other stay, at another time; an older delivery comes last.
    assert deliver(4, (11, 8, 2000, 130.0)) == {(7, 5), (8, 3)}
    assert deliver(3, (11, 7, 0, 80.0)) == {(7, 5), (8, 3)}
    # A correction takes an alarm back.
    assert deliver(5, (7, 8, 29, 100.0)) == {(7, 5)}


def test_spells_across_weeks_are_found_without_python_calls(spark):
    week = datetime(2025, 3, 6, tzinfo=timezone.utc)  # weeks are counted from 1970
    schema = SOURCE_SCHEMAS["vital_signs"]
    random, rows = Random(7), []
    for stay in range(120):  # readings made up for the test, most of them near the turns of weeks
        for _ in range(random.randint(1, 14)):
            at = random.randint(0, 2) * 7 * 1440 + random.choice([random.randint(-40, 75), random.randint(-9000, 9000)])
            rows.append({"vitalperiodicid": len(rows), KEY: stay, "observationoffset": 0, "loadedat": week,
                         "observationtime": week + timedelta(minutes=at), "heartrate": random.choice([130.0, 130.0, 130.0, 80.0])})
    vitals = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    spells = sustained_spells(delivered_readings(vitals))
    plan = spells._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    micros = lambda t: round(t.timestamp() * 1e6)
    expected = {(r[0], r[1], *map(micros, r[2:5]), r[5]) for r in _expected([{"systemicsystolic": None, "sao2": None} | r for r in rows])}
    got = [tuple(r) for r in spells.collect()]
    assert len(expected) > 50 and len(got) == len(expected) and set(got) == expected
