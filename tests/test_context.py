"""Lab values known at a time, and calibrated probabilities, against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from staykit.operators.calibration import calibrate, severity_scores
from staykit.operators.lab_context import known_lab_values
from staykit.sources.schemas import CRITICAL_LABS

KEY = "patientunitstayid"


def test_values_known_at_a_time(spark):
    rng, start = random.Random(7), datetime(2025, 1, 1)
    names = ["Glucose", "glucose/creatinine", "WBC's", None, "other"]

    def moment():
        return start + timedelta(hours=rng.randint(0, 200))

    labs = []
    for labid in range(400):
        stay, drawn = rng.choice([1, 1, 1, 2, 3]), moment()
        loads = {drawn + timedelta(hours=rng.choice([0, 1, 90])) for _ in range(rng.choice([1, 1, 3]))}
        for load in loads:  # later versions may change everything but the stay
            row = (labid, stay, load, rng.choice(names), rng.choice([None, math.nan, math.inf, 1.0, 2.5, -3.0]), moment())
            labs += [row] * rng.choice([1, 1, 2])
    asked = [(i, rng.choice([1, 1, 2, 4]), moment()) for i in range(150)]
    want = {}
    for i, stay, at in asked:
        latest = {}
        for row in labs:
            if row[1] == stay and row[2] <= at and (row[0] not in latest or row[2] > latest[row[0]][2]):
                latest[row[0]] = row
        for test in CRITICAL_LABS:
            found = [(r[5], r[0], r[4]) for r in latest.values()
                     if r[3] and test in r[3].lower() and r[4] is not None and math.isfinite(r[4])]
            want[i, test] = (stay, max(found)[2], max(found)[0]) if found else (stay, None, None)
    made = spark.createDataFrame(labs, f"labid long, {KEY} long, loadedat timestamp, labname string, labresult double, labresulttime timestamp")
    questions = spark.createDataFrame(asked, f"id long, {KEY} long, at timestamp")
    got = known_lab_values(questions.repartition(3), made.repartition(5), "id", "at").collect()
    assert len(got) == len(want) and {(r.id, r.test): (r[KEY], r.value, r.drawn_at) for r in got} == want


@pytest.mark.parametrize("steps", [3, 1000])
def test_probabilities_equal_a_fit_over_all_scores(spark, steps):
    rng = random.Random(steps)
    rows = []
    for i in range(1500):
        score = rng.randint(0, steps) / steps
        rows.append((i, score, rng.choice([None, *[rng.random() < score] * 6])))
    totals = defaultdict(lambda: [0, 0])
    for _, score, died in rows:
        if died is not None:
            totals[score][0] += died
            totals[score][1] += 1
    scores = sorted(totals)
    # The fitted value is the highest, over starts at or below the score, of the lowest share up to any end above.
    sums = [(0, 0)]
    for s in scores:
        sums.append((sums[-1][0] + totals[s][0], sums[-1][1] + totals[s][1]))
    fitted, best = {}, {}
    for a in range(len(scores)):
        low = None
        for b in range(len(scores) - 1, a - 1, -1):
            share = Fraction(sums[b + 1][0] - sums[a][0], sums[b + 1][1] - sums[a][1]) if steps < 100 else (
                (sums[b + 1][0] - sums[a][0]) / (sums[b + 1][1] - sums[a][1]))
            low = share if low is None else min(low, share)
            best[b] = max(best.get(b, 0), low)
    fitted = {s: float(best[i]) for i, s in enumerate(scores)}
    made = spark.createDataFrame(rows, f"{KEY} long, score double, died boolean").repartition(4)
    got = calibrate(made).collect()
    assert len(got) == len(rows)
    for r in got:
        below = [s for s in scores if s <= r.score]
        assert r.probability == pytest.approx(fitted[below[-1] if below else scores[0]], abs=1e-12)
    assert sum(r.probability for r in got if r.died is not None) == pytest.approx(sum(bool(r.died) for r in got))
    assert [r.probability for r in calibrate(made.where("died is null")).take(1)] == [None]


def test_severity_scores_choose_one_row(spark):
    day = [datetime(2025, 1, d) for d in (1, 2)]
    rows = [(1, "ALIVE", 0.2, day[0]), (1, "Expired ", 0.1, day[1]), (1, None, 0.1, day[1]), (1, "x", -1.0, day[1]),
            (2, None, 0.5, day[0]), (2, "ALIVE", 0.5, day[0]), (3, None, 1.0, day[0]), (4, "ALIVE", None, day[0]),
            (5, "ALIVE", math.nan, day[0])]
    made = spark.createDataFrame(rows, f"{KEY} long, actualicumortality string, predictedicumortality double, recordedat timestamp")
    assert sorted(map(tuple, severity_scores(made).collect())) == [(1, 0.1, True), (2, 0.5, False), (3, 1.0, None)]
