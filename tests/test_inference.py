"""Model steps: call rules, error capture, chaining and fan-out computed once per row."""

from __future__ import annotations

import hashlib

import pytest

from staykit.operators.inference import ModelStep, run_steps
from staykit.plans.content import StepSettings, content_steps, multimodal_content, step_output_rows
from staykit.plans.notes import nutrition_plans, nutrition_steps


def counting_echo(counter, tag: str, fail_on: str | None = None):
    """A stand-in text model: tags and hashes its prompt, counting every call."""
    def model(prompt, mission, params):
        counter.add(1)
        if fail_on is not None and fail_on in prompt:
            raise RuntimeError("refused")
        return f"{tag}[{mission}]:{hashlib.md5(prompt.encode()).hexdigest()[:8]}"
    return model


def digest_bytes(counter):
    """A stand-in binary model: SHA-256 of its prompt and parameters."""
    def model(prompt, mission, params):
        counter.add(1)
        return hashlib.sha256((repr(sorted(params.items())) + prompt).encode()).digest()
    return model


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()[:8]


@pytest.fixture()
def notes(spark):
    # Made-up case notes for the test, including empty, null and repeated text.
    rows = [(1, "Diet: soft\nWeight: 60 kg"), (2, ""), (3, None), (4, "Diet: soft\nWeight: 60 kg"),
            (5, "please FAIL here")]
    return spark.createDataFrame(rows, "noteid long, notetext string")


def test_chain_rules(spark, notes):
    calls = spark.sparkContext.accumulator(0)
    steps = nutrition_steps(counting_echo(calls, "A", fail_on="FAIL"), counting_echo(calls, "P"),
                            assessor_mission="m1", assessor_instruction="Assess.",
                            planner_mission="m2", planner_instruction="")
    got = {r["noteid"]: r for r in nutrition_plans(notes, steps).collect()}
    a1 = f"A[m1]:{md5('Assess.' + chr(10) * 2 + 'Diet: soft' + chr(10) + 'Weight: 60 kg')}"
    assert got[1]["assessment"] == a1 and got[1]["plan"] == f"P[m2]:{md5(a1)}"
    assert got[1]["error"] is None
    assert got[4]["assessment"] == a1  # repeated text is answered in its own row
    assert got[2]["assessment"] == f"A[m1]:{md5('Assess.' + chr(10) * 2)}"  # empty text is an input
    assert (got[3]["assessment"], got[3]["plan"], got[3]["error"]) == (None, None, None)
    assert (got[5]["assessment"], got[5]["plan"], got[5]["error"]) == (None, None, "assessment")
    # four notes reach the assessor (not the null one); three assessments reach the planner
    assert calls.value == 4 + 3


def test_fan_out_runs_each_step_once_per_row(spark):
    calls = spark.sparkContext.accumulator(0)
    topics = spark.createDataFrame([(1, "Topic: sleep"), (2, None), (3, "Topic: {braces} \"q\" 🙂")],
                                   "topicid long, topictext string")
    steps = content_steps(counting_echo(calls, "W"), counting_echo(calls, "D"),
                          digest_bytes(calls), digest_bytes(calls))
    wide = multimodal_content(topics, steps).cache()
    rows = {r["topicid"]: r for r in wide.collect()}
    assert calls.value == 2 * 4  # two non-null topics, four steps each, computed once
    assert all(rows[2][c] is None for c in ("article", "image_description", "image", "speech"))
    assert isinstance(rows[1]["image"], (bytes, bytearray)) and len(rows[1]["image"]) == 32
    long = step_output_rows(wide, steps).collect()
    assert calls.value == 2 * 4  # saving outputs reads the cached result, no new calls
    assert sorted({r["step"] for r in long}) == ["article", "image", "image_description", "speech"]
    article = next(r for r in long if r["topicid"] == 1 and r["step"] == "article")
    assert bytes(article["payload"]).decode() == rows[1]["article"]
    assert article["media_type"].startswith("text/plain")


def test_each_content_step_has_its_own_settings(spark):
    def told(prompt, mission, params):
        return f"{mission}|{params.get('tone')}|{prompt}"

    def told_bytes(prompt, mission, params):
        return told(prompt, mission, params).encode()

    settings = {"article": StepSettings("write", "Article:", {"tone": "warm"}), "image": StepSettings("draw", "Sketch:")}
    steps = content_steps(told, told, told_bytes, told_bytes, settings)
    row = multimodal_content(spark.createDataFrame([(1, "sleep")], "topicid long, topictext string"), steps).first()
    assert row.article == "write|warm|Article:\n\nsleep"
    assert bytes(row.image).decode() == f"draw|None|Sketch:\n\n{row.image_description}"
    assert bytes(row.speech).decode().endswith(f"|None|{row.article}")
    with pytest.raises(ValueError):
        content_steps(told, told, told_bytes, told_bytes, {"video": StepSettings("film")})


def test_step_validation(spark, notes):
    with pytest.raises(ValueError):
        run_steps(notes, [ModelStep("x", "missing", lambda p, m, q: p)])
    with pytest.raises(ValueError):
        run_steps(notes, [ModelStep("notetext", "notetext", lambda p, m, q: p)])


def test_outputs_leave_the_worker_in_small_chunks(spark):
    calls = spark.sparkContext.accumulator(0)
    df = spark.range(0, 100).selectExpr("id", "cast(id as string) as text").coalesce(1)
    out = run_steps(df, [ModelStep("img", "text", digest_bytes(calls), output="binary")],
                    chunk_rows=7)
    rows = out.collect()
    assert len(rows) == 100 and calls.value == 100
    assert sorted(r["id"] for r in rows) == list(range(100))
