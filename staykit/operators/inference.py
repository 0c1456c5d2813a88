"""Batch inference: user-supplied model steps applied across whole DataFrames.

A *step* turns one input column into one output column by calling a model
with a prompt (the step's instruction, a blank line, then the input). Steps
chain (a later step reads an earlier step's output) and fan out (several
steps read the same output); a chain of steps runs in **one** Arrow-batched
``mapInPandas`` pass, so each row crosses to Python once and every step's
output is computed once per row, however many later steps read it.

Rules per row and step:

* a null input gives a null output and no call; empty text is an input;
* a failing call gives a null output and does not fail the job; the
  ``error`` column names the first failing step;
* steps reading a null output get null in turn, without a call.

Model calls are neither free nor repeatable, so callers write the result
(see :func:`staykit.plans.prediction.write_report`) before reusing it;
every further action on an unwritten result would call the models again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class ModelStep:
    """One model call per row.

    ``model(prompt, mission, params)`` returns text (``output="text"``) or
    bytes (``output="binary"``). ``setup``, when given, is called once per
    partition to create that callable (for example, to open one client per
    task) and ``model`` is ignored. ``pre_process`` is a plain Python
    function applied to the input text before the prompt is built.
    """

    name: str
    input_col: str
    model: Callable[[str, str | None, Mapping[str, Any]], Any] | None = None
    instruction: str = ""
    mission: str | None = None
    params: Mapping[str, Any] = field(default_factory=dict)
    output: str = "text"
    setup: Callable[[], Callable[[str, str | None, Mapping[str, Any]], Any]] | None = None
    pre_process: Callable[[str], str] | None = None

    @property
    def spark_type(self) -> T.DataType:
        return T.BinaryType() if self.output == "binary" else T.StringType()


def run_steps(df: DataFrame, steps: Sequence[ModelStep], error_col: str | None = "error",
              min_partitions: int | None = None, chunk_rows: int | None = None) -> DataFrame:
    """Adds one output column per step (named after the step), plus ``error_col``.

    Rows are first spread over ``min_partitions`` tasks, by default as many as
    the cluster runs at once, since the task count caps concurrent model calls.
    Results leave the Python worker in chunks of ``chunk_rows`` rows (by
    default 16 when a step returns bytes, such as images or audio, else
    512), so a worker holds at most one chunk of outputs at a time.
    """
    if chunk_rows is None:
        chunk_rows = 16 if any(s.output == "binary" for s in steps) else 512
    names = set(df.columns)
    for s in steps:
        if s.input_col not in names:
            raise ValueError(f"step {s.name!r} reads unknown column {s.input_col!r}")
        if s.name in df.columns:
            raise ValueError(f"step {s.name!r} would overwrite an input column")
        names.add(s.name)
    df = df.repartition(min_partitions or df.sparkSession.sparkContext.defaultParallelism)
    out_fields = [T.StructField(s.name, s.spark_type) for s in steps]
    if error_col:
        out_fields.append(T.StructField(error_col, T.StringType()))
    schema = T.StructType(df.schema.fields + out_fields)
    specs = [(s.name, s.input_col, s.model, s.setup, s.instruction, s.mission, dict(s.params),
              s.pre_process) for s in steps]

    def apply(batches):
        # Self-contained so it pickles by value: nothing here imports this package.
        import pandas as pd

        models = [setup() if setup else model for _, _, model, setup, *_ in specs]

        def answer(pdf):
            columns = {c: list(pdf[c]) for c in pdf.columns}
            n = len(pdf)
            errors = [None] * n
            for (name, source, _, _, instruction, mission, params, pre), call in zip(specs, models):
                inputs = columns[source]
                outputs = [None] * n
                for i in range(n):
                    text = inputs[i]
                    if text is None or (isinstance(text, float) and text != text):
                        continue
                    try:
                        if pre is not None:
                            text = pre(text)
                        prompt = f"{instruction}\n\n{text}" if instruction else text
                        outputs[i] = call(prompt, mission, params)
                    except Exception:
                        outputs[i] = None
                        if errors[i] is None:
                            errors[i] = name
                columns[name] = outputs
            if error_col:
                columns[error_col] = errors
            return pd.DataFrame(columns, columns=list(columns))

        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                yield answer(batch.iloc[start:start + chunk_rows])

    return df.mapInPandas(apply, schema)


def run_step(df: DataFrame, step: ModelStep, error_col: str | None = None,
             min_partitions: int | None = None, chunk_rows: int | None = None) -> DataFrame:
    """A single step (see :func:`run_steps`)."""
    return run_steps(df, [step], error_col, min_partitions, chunk_rows)
