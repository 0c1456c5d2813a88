"""Nutrition case notes → assessment → meal plan, for every note.

Two chained model steps run in one pass per row; a failure in either keeps
the row, records the failing step in ``error`` and nulls the later outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.functions.text import render_template
from staykit.operators.inference import ModelStep, run_step, run_steps
from staykit.plans.prediction import write_report
from staykit.session import work_folder
from staykit.sources.catalog import read_source
from staykit.sources.payloads import records_to_csv_text
from staykit.sources.schemas import KEY

ASSESSOR_MISSION = "You are a clinical dietitian assessing the nutrition needs of ICU patients."
ASSESSOR_INSTRUCTION = ("Assess this patient's nutrition status from the case note: energy and "
                        "protein needs, risks and any dietary restrictions.")
PLANNER_MISSION = "You are a clinical dietitian writing practical meal plans."
PLANNER_INSTRUCTION = "Write a one-day meal plan that follows this nutrition assessment."

StepModel = Callable[[str, str | None, Mapping[str, Any]], str]


def nutrition_steps(assessor: StepModel, planner: StepModel,
                    assessor_mission: str = ASSESSOR_MISSION,
                    assessor_instruction: str = ASSESSOR_INSTRUCTION,
                    planner_mission: str = PLANNER_MISSION,
                    planner_instruction: str = PLANNER_INSTRUCTION,
                    text_col: str = "notetext") -> list[ModelStep]:
    """The assessment step reads the note; the plan step reads the assessment."""
    return [
        ModelStep("assessment", text_col, assessor, assessor_instruction, assessor_mission),
        ModelStep("plan", "assessment", planner, planner_instruction, planner_mission),
    ]


def nutrition_plans(notes: DataFrame, steps: list[ModelStep], key: str = "noteid",
                    text_col: str = "notetext") -> DataFrame:
    """``(noteid, assessment, plan, error)`` for every note (lazy; write before reuse)."""
    out = run_steps(notes.select(key, text_col), steps)
    return out.select(key, *[s.name for s in steps], "error")


def nutrition_plan_job(spark: SparkSession, source_dir: str, assessor: StepModel,
                       planner: StepModel, output_dir: str | None = None, **settings: str) -> DataFrame:
    """Runs both steps over every case note and writes the results.

    ``settings`` are the missions and instructions of :func:`nutrition_steps`.
    """
    notes = read_source(spark, source_dir, "case_notes")
    out = output_dir or work_folder(spark, "nutrition_plans")
    return write_report(nutrition_plans(notes, nutrition_steps(assessor, planner, **settings)), out)


@dataclass(frozen=True)
class TemplateStep:
    """A model step that fills a template.

    ``prepare`` is given the table that the step's input comes from and returns
    what the step may see of it.
    """

    template: str
    model: StepModel
    mission: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] = lambda table: table

    def answer(self, rows: DataFrame, name: str, prompt: str, concurrency: int | None) -> DataFrame:
        step = ModelStep(name, prompt, self.model, mission=self.mission, params=self.params)
        return run_step(rows, step, min_partitions=concurrency)


def record_grounded_plans(notes: DataFrame, features: DataFrame, assess: TemplateStep, plan: TemplateStep,
                          output_dir: str | None = None, concurrency: int | None = None,
                          key: str = KEY) -> DataFrame:
    """Assesses each note together with its stay's record, then plans meals from the assessment.

    ``assess`` prepares the feature table and fills ``{note}`` and ``{record}``, the
    record as CSV text, empty for notes of no known stay. ``plan`` prepares the
    assessments and fills ``{assessment}``. Null notes are not sent to any model;
    a failed call gives null. ``concurrency`` bounds the calls made at a time.
    """
    out = output_dir or work_folder(notes.sparkSession, "record_grounded_plans")
    shown = assess.prepare(features)
    records = shown.select(key, records_to_csv_text(shown).alias("record"))
    prompt = render_template(assess.template, note=F.col("notetext"), record=F.coalesce("record", F.lit("")))
    asked = notes.join(records, key, "left").select(
        "noteid", F.when(F.col("notetext").isNotNull(), prompt).alias("assess_prompt"))
    assessed = write_report(assess.answer(asked, "assessment", "assess_prompt", concurrency), f"{out}/assessments")
    filled = plan.prepare(assessed).withColumn(
        "plan_prompt", F.when(F.col("assessment").isNotNull(),
                              render_template(plan.template, assessment=F.col("assessment"))))
    planned = plan.answer(filled, "plan", "plan_prompt", concurrency)
    return write_report(planned.select("noteid", "assess_prompt", "assessment", "plan_prompt", "plan"), f"{out}/plans")
