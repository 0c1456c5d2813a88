"""Topic → article → (image description → image; speech), for every topic.

The article step's output feeds two steps. All four run as one linear pass
per row, so each article is written once however many steps read it; the
wide result is written, then every step's output is saved as rows of
``(topicid, step, media_type, payload)`` partitioned by step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.operators.inference import ModelStep, run_steps
from staykit.plans.prediction import write_report
from staykit.session import work_folder
from staykit.sources.catalog import read_source


@dataclass(frozen=True)
class StepSettings:
    """What a step tells its model: its mission, the text before each input, and parameters."""

    mission: str
    instruction: str = ""
    params: Mapping[str, Any] = field(default_factory=dict)


DEFAULT_SETTINGS = {
    "article": StepSettings("You write clear, accurate health articles for a general audience.",
                            "Write a short article on the following request.", {"max_tokens": 2000}),
    "image_description": StepSettings("You turn articles into prompts for an illustration.",
                                      "Describe one image that illustrates this article, in two sentences.",
                                      {"max_tokens": 200}),
    "image": StepSettings("You draw illustrations for health articles.", "Draw this illustration, without any text in it.",
                          {"size": "1024x1024"}),
    "speech": StepSettings("You read articles aloud.", params={"voice": "neutral"}),
}

# Media type saved with each step's output.
MEDIA_TYPES = {
    "article": "text/plain; charset=utf-8",
    "image_description": "text/plain; charset=utf-8",
    "image": "image/png",
    "speech": "audio/mpeg",
}

StepModel = Callable[[str, str | None, Mapping[str, Any]], Any]


def content_steps(writer: StepModel, describer: StepModel, imager: StepModel, speaker: StepModel,
                  settings: Mapping[str, StepSettings] | None = None,
                  text_col: str = "topictext") -> list[ModelStep]:
    """Article from the topic; description and speech from the article; image from the description.

    ``settings`` replaces the default settings of the steps it names.
    """
    if unknown := set(settings or {}) - set(DEFAULT_SETTINGS):
        raise ValueError(f"settings for unknown steps: {sorted(unknown)}")
    chosen = DEFAULT_SETTINGS | dict(settings or {})

    def step(name: str, source: str, model: StepModel, output: str = "text") -> ModelStep:
        told = chosen[name]
        return ModelStep(name, source, model, told.instruction, told.mission, told.params, output)

    return [step("article", text_col, writer), step("image_description", "article", describer),
            step("image", "image_description", imager, "binary"), step("speech", "article", speaker, "binary")]


def multimodal_content(topics: DataFrame, steps: list[ModelStep], key: str = "topicid",
                       text_col: str = "topictext") -> DataFrame:
    """``(topicid, <one column per step>)`` for every topic (lazy; write before reuse)."""
    out = run_steps(topics.select(key, text_col), steps, error_col=None)
    return out.select(key, *[s.name for s in steps])


def step_output_rows(wide: DataFrame, steps: list[ModelStep], key: str = "topicid",
                     media_types: Mapping[str, str] = MEDIA_TYPES) -> DataFrame:
    """One row per (key, step) with the step's media type and output bytes.

    Text outputs are encoded as UTF-8 so every payload is binary; the rows
    come from one ``unpivot`` of the written wide table, never a union of
    branches that would recompute it.
    """
    as_bytes = wide.select(key, *[
        (F.encode(F.col(s.name), "UTF-8") if s.output == "text" else F.col(s.name)).alias(s.name)
        for s in steps])
    long = as_bytes.unpivot([key], [s.name for s in steps], "step", "payload")
    media = F.create_map(*[x for s in steps for x in (F.lit(s.name),
                                                     F.lit(media_types.get(s.name, "application/octet-stream")))])
    return long.select(key, "step", media[F.col("step")].alias("media_type"), "payload")


def save_step_outputs(rows: DataFrame, path: str) -> None:
    """Writes step output rows as Parquet partitioned by step."""
    rows.write.mode("overwrite").partitionBy("step").parquet(path)


def multimodal_content_job(spark: SparkSession, source_dir: str, writer: StepModel,
                           describer: StepModel, imager: StepModel, speaker: StepModel,
                           output_dir: str | None = None,
                           settings: Mapping[str, StepSettings] | None = None) -> DataFrame:
    """Runs the four steps over every topic, writes the results and saves every step output."""
    topics = read_source(spark, source_dir, "content_topics")
    steps = content_steps(writer, describer, imager, speaker, settings)
    out = output_dir or work_folder(spark, "multimodal_content")
    wide = write_report(multimodal_content(topics, steps), f"{out}/results")
    save_step_outputs(step_output_rows(wide, steps), f"{out}/step_outputs")
    return wide
