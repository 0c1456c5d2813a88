"""Lab values, hourly vitals, landmarks, similar stays and the audits of models."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reply_rules import parse
from rowcheck import assert_same_rows, duck, normalised
from staykit.functions.replies import EXPIRED, SURVIVED
from staykit.operators import shifts
from staykit.operators.history import patient_history
from staykit.plans import feature_jobs, history_jobs, landmarks, scoring_jobs
from staykit.plans.features import masked_features
from staykit.sources.catalog import read_source
from staykit.sources.schemas import CRITICAL_LABS, KEY, MASKED_COLUMNS


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (history_jobs.critical_lab_values, history_jobs.CRITICAL_LAB_VALUES_SQL),
    (history_jobs.hourly_vitals, history_jobs.HOURLY_VITALS_SQL),
    (history_jobs.patient_history_features, history_jobs.PATIENT_HISTORY_FEATURES_SQL),
    (scoring_jobs.reply_lab_context, scoring_jobs.REPLY_LAB_CONTEXT_SQL),
    (scoring_jobs.hospital_mortality_ratios, scoring_jobs.HOSPITAL_MORTALITY_RATIOS_SQL),
], ids=["critical_lab_values", "hourly_vitals", "patient_history_features", "reply_lab_context", "hospital_mortality_ratios"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_landmarks_equal_feature_tables_built_from_known_rows(spark, folder):
    got = history_jobs.landmark_features(spark, folder)
    src = feature_jobs.load_feature_sources(spark, folder)
    for hours in (6, 48):
        admitted = src["stays"].select(KEY, (F.col("unitadmittime") + timedelta(hours=hours)).alias("until"))
        known = {n: src[n].join(admitted, KEY).where("loadedat <= until").drop("until")
                 for n in ("lab_results", "vital_signs")}
        want = masked_features(src["stays"], known["lab_results"], known["vital_signs"])
        assert normalised(got.where(F.col("hours") == hours).select(*MASKED_COLUMNS).collect()) == \
            normalised(want.collect())


def test_landmarks_never_broadcast_the_repeated_stays(spark, small_dir):
    src = feature_jobs.load_feature_sources(spark, small_dir)
    known = landmarks.first_known(src["lab_results"], src["stays"], "labid", landmarks.LANDMARK_HOURS)
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unsupported_factors_match_plain_python(spark, folder):
    names = defaultdict(str)
    for r in spark.read.parquet(f"{folder}/lab_results.parquet").select(KEY, "labname").collect():
        names[r[0]] += "\n" + (r[1] or "").lower()
    want = set()
    for r in spark.read.parquet(f"{folder}/prediction_replies.parquet").collect():
        factors = "\n".join(f or "" for f in parse(r.reply)[2]).lower()
        want |= {(r.replyid, t, r[KEY], r.model) for t in CRITICAL_LABS if t in factors and t not in names[r[KEY]]}
    got = [tuple(r) for r in scoring_jobs.unsupported_factors(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_model_and_score_areas_match_all_pairs(spark, folder):
    rows = spark.read.parquet(f"{folder}/stay_outcomes.parquet").collect()
    stays = {r[0] for r in spark.read.parquet(f"{folder}/stays.parquet").select(KEY).collect()}
    truth = {}
    for r in rows:
        score = r.predictedicumortality
        if r[KEY] in stays and r.actualicumortality is not None and score is not None and 0 <= score <= 1:
            new = (r.recordedat, score, "expired" in r.actualicumortality.lower())
            truth[r[KEY]] = max(new, truth.get(r[KEY], new))
    by_model = defaultdict(list)
    for r in scoring_jobs.latest_reply_rows(spark, folder).collect():
        by_model[r.model] += [({EXPIRED: 1, SURVIVED: 0}.get(parse(r.reply)[1], 0.5), *truth[r[KEY]][1:])] \
            if r[KEY] in truth else []

    def area(pairs):
        dead, alive = [p for p, d in pairs if d], [p for p, d in pairs if not d]
        if dead and alive:
            return sum((a > b) + (a == b) / 2 for a in dead for b in alive) / len(dead) / len(alive)

    want = [(m, len(v), sum(d for *_, d in v), area([(p, d) for p, _, d in v]), area([(s, d) for _, s, d in v]))
            for m, v in by_model.items()]
    assert_same_rows(scoring_jobs.models_against_severity_score(spark, folder), want)


def test_heart_rate_shifts_equal_the_unpruned_search(spark, folder):
    latest = {}
    for r in read_source(spark, folder, "vital_signs").select("vitalperiodicid", "loadedat", KEY, "observationoffset", "heartrate").collect():
        if r[0] not in latest or r[1] > latest[r[0]][1]:
            latest[r[0]] = r
    points = defaultdict(lambda: defaultdict(list))
    for r in latest.values():
        if r[4] is not None and math.isfinite(r[4]):
            points[r[2]][r[3]].append(r[4])
    stretches = defaultdict(list)
    for r in history_jobs.heart_rate_shifts(spark, folder).collect():
        stretches[r[KEY]].append(r)
    assert stretches.keys() == points.keys()
    for stay, at in points.items():
        offsets, got = sorted(at), sorted(stretches[stay], key=lambda r: r.position)
        values = np.array([np.mean(at[o]) for o in offsets])
        first, cost = 0, 0.0
        for i, r in enumerate(got, 1):
            part = values[first:first + r.points]
            assert (r.position, r.start_offset, r.end_offset) == (i, offsets[first], offsets[first + r.points - 1])
            assert r.level == pytest.approx(part.mean())
            cost += ((part - part.mean()) ** 2).sum() + 1000
            first += r.points
        assert first == len(values)
        if len(values) <= 300:
            least = [0.0]
            sums, squares = np.append(0, values.cumsum()), np.append(0, (values ** 2).cumsum())
            for end in range(1, len(values) + 1):
                start = np.arange(end)
                inside = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
                least.append((np.array(least) + inside).min() + 1000)
            assert cost == pytest.approx(least[-1])


def test_stays_split_together_equal_stays_split_alone(spark):
    rng = np.random.default_rng(5)
    stays = [np.round(rng.normal(80, 8, n) + 40 * (np.arange(n) > n // 2)) for n in (1, 2, 9, 1, 30, 100, 101, 250, 17)]
    sizes = np.array([len(v) for v in stays])
    alone = [[start for start in shifts.best_split(v, 1000.0)] for v in stays]
    first = shifts.short_splits(np.concatenate(stays), sizes, 1000.0)
    assert [np.flatnonzero(part).tolist() for part in np.split(first, np.cumsum(sizes)[:-1])] == alone

    rows = [(1000 * s + i, s, i, float(v), datetime(2025, 1, 1)) for s, values in enumerate(stays) for i, v in enumerate(values)]
    made = spark.createDataFrame(rows, f"vitalperiodicid long, {KEY} long, observationoffset long, heartrate double, loadedat timestamp")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)  # so that stays go on over several batches
    try:
        got = sorted((r[0], r.position, r.start_offset) for r in shifts.level_shifts(made).collect())
    finally:
        spark.conf.set(size, before)
    assert got == [(s, i, start) for s, starts in enumerate(alone) for i, start in enumerate(starts, 1)]


def test_history_counts_only_what_had_ended(spark):
    day = datetime(2025, 1, 1)
    rows = [(1, "a", day, 0), (2, "a", day, 60), (3, "a", day + timedelta(hours=1), None), (4, "a", day + timedelta(hours=2), -600),
            (5, "a", day + timedelta(hours=3), 10), (6, "b", day, 5)]
    made = spark.createDataFrame(rows, f"{KEY} long, uniquepid string, unitadmittime timestamp, unitdischargeoffset long")
    assert sorted(map(tuple, patient_history(made).collect())) == [
        (1, 0, 0, None, None, 0), (2, 0, 0, None, None, 0), (3, 2, 2, 2, 0.0, 60), (4, 3, 2, 2, 1.0, 60),
        (5, 4, 3, 2, 2.0, -540), (6, 0, 0, None, None, 0)]
