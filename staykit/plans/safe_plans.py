"""Meal plans that never name what a client is allergic to.

Each note is assessed once. The planner is then asked in rounds: a round sends only the
notes that still lack a safe plan, and its answers are written before the next begins,
so a lost executor repeats at most the calls of its own round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.operators.inference import ModelStep, run_step
from staykit.plans.notes import (ASSESSOR_INSTRUCTION, ASSESSOR_MISSION, PLANNER_INSTRUCTION, PLANNER_MISSION,
                                 StepModel)
from staykit.plans.prediction import write_report
from staykit.session import work_folder

ALLERGY_LABEL = "Allergies:"
NO_ALLERGY = "none known"


def allergens(note: Column) -> Column:
    """What the note's allergy lines list, in lower case and without repeats; empty for null."""
    lines = F.filter(F.split(note, "\n"), lambda line: line.startswith(ALLERGY_LABEL))
    parts = F.flatten(F.transform(lines, lambda line: F.split(F.substring(line, len(ALLERGY_LABEL) + 1, 1 << 30), ",")))
    names = F.transform(parts, lambda part: F.regexp_replace(F.lower(part), r"(?U)^\s+|\s+$", ""))
    listed = F.array_distinct(F.filter(names, lambda name: ~name.isin("", NO_ALLERGY)))
    return F.coalesce(listed, F.array().cast("array<string>"))


def allergy_safe_plans(notes: DataFrame, assessor: StepModel, planner: StepModel, output_dir: str | None = None,
                       attempts: int = 3, concurrency: int | None = None) -> DataFrame:
    """``noteid, allergens, calls, rejected, plan`` for every row of ``notes``, written to ``output_dir``.

    The planner reads the note's id and assessment, and is told the number of the ``call``
    in its parameters. A plan is null if no answer of all ``attempts`` was safe. ``rejected``
    counts unsafe answers; a failed call is no answer. Null notes, and those whose
    assessment failed, are not planned. Repeated notes are planned each by itself.
    """
    out = output_dir or work_folder(notes.sparkSession, "allergy_safe_plans")
    asked = notes.select("noteid", "notetext", allergens(F.col("notetext")).alias("allergens"))
    assess = ModelStep("assessment", "notetext", assessor, ASSESSOR_INSTRUCTION, ASSESSOR_MISSION)
    assessed = write_report(run_step(asked, assess, min_partitions=concurrency).drop("notetext"), f"{out}/assessments")
    request = F.concat(F.lit("Note "), F.coalesce(F.col("noteid").cast("string"), F.lit("")), F.lit("\n\n"), "assessment")
    rows = assessed.select("noteid", "allergens", request.alias("request"), F.lit(0).cast("long").alias("calls"),
                           F.lit(0).cast("long").alias("rejected"), F.lit(None).cast("string").alias("plan"))
    finished = [rows.where("request is null")]
    unplanned = rows.where("request is not null")
    for call in range(1, attempts + 1):
        step = ModelStep("answer", "request", planner, PLANNER_INSTRUCTION, PLANNER_MISSION, {"call": call})
        unsafe = F.exists("allergens", lambda name: F.contains(F.lower("answer"), name))
        answered = run_step(unplanned, step, min_partitions=concurrency).select(
            "noteid", "allergens", "request", F.lit(call).cast("long").alias("calls"),
            (F.col("rejected") + F.when(F.col("answer").isNotNull() & unsafe, 1).otherwise(0)).alias("rejected"),
            F.when(~unsafe, F.col("answer")).alias("plan"))
        answered = write_report(answered, f"{out}/calls/{call}")
        finished.append(answered.where("plan is not null"))
        unplanned = answered.where("plan is null")
    plans = reduce(DataFrame.unionByName, [*finished, unplanned])
    return write_report(plans.select("noteid", "allergens", "calls", "rejected", "plan"), f"{out}/plans")
