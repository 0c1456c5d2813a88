"""Allergy-safe meal plans against plain Python, with failing model calls. Notes and answers are made up."""

from __future__ import annotations

from staykit.plans.safe_plans import allergy_safe_plans

NOTES = [
    (1, "Client: A\nAllergies: Eggs,  none known , soy,eggs,\nGoals: sleep", ["eggs", "soy"]),
    (2, "Allergies: shellfish\nAllergies:  Gluten\t", ["shellfish", "gluten"]),
    (3, "Allergies: none known", []),
    (4, None, []),
    (5, "", []),
    (6, " Allergies: eggs\nallergies: soy", []),
    (7, "Allergies: eggs, gluten", ["eggs", "gluten"]),
    (8, "Allergies: a.c", ["a.c"]),
    (9, "Allergies: eggs", ["eggs"]),
    (9, "Allergies: eggs", ["eggs"]),
    (None, "Allergies: soy", ["soy"]),
]


def answer(note, call):
    if note % 3 == 0 and call == 1:
        raise RuntimeError("no answer")
    return "Eggs, Peanuts and Soy" if (note + call) % 2 == 0 else "Shellfish, Gluten and Sesame"


def expected(note, text, names):
    calls = rejected = 0
    while text is not None and calls < 3:
        calls += 1
        try:
            plan = answer(note or 0, calls)
        except RuntimeError:
            continue
        if not any(n in plan.lower() for n in names):
            return note, names, calls, rejected, plan
        rejected += 1
    return note, names, calls, rejected, None


def test_plans_are_safe_and_notes_assessed_once(spark, tmp_path):
    assessed = spark.sparkContext.accumulator(0)

    def assessor(prompt, mission, params):
        assessed.add(1)
        return "assessed"

    def planner(prompt, mission, params):
        note = prompt.split("\n\n")[1].removeprefix("Note ")
        if not prompt.endswith("\n\nassessed"):
            return "eggs, soy, gluten"
        if int(note or 0) % 3 == 0 and params["call"] == 1:
            raise RuntimeError("no answer")
        return "Eggs, Peanuts and Soy" if (int(note or 0) + params["call"]) % 2 == 0 else "Shellfish, Gluten and Sesame"

    notes = spark.createDataFrame([(i, t, "x") for i, t, _ in NOTES], "noteid long, notetext string, plan string")
    got = allergy_safe_plans(notes, assessor, planner, str(tmp_path / "out"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(expected(*n)) for n in NOTES)
    assert assessed.value == sum(t is not None for _, t, _ in NOTES)
    assert spark.read.parquet(str(tmp_path / "out/plans")).count() == len(NOTES)
    assert allergy_safe_plans(notes.limit(0), assessor, planner).count() == 0
