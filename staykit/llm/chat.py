"""Chat formatting with every participant in turn as the assistant.

For each participant of a dialogue the whole dialogue is rendered once: their
turns as the assistant's, all others as those of named users. The spans to train
on are the assistant's words with their end mark.

A dialogue is rendered in parts of a fixed range of turn numbers, so one that
holds a large share of all rows is many rows of bounded size; ordinary
dialogues have a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a mark of the format."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id, speaker, part, n_turns, text, train_spans`` from ``conv_id, turn, role, text`` rows.

    One row per dialogue, participant and part. ``train_spans`` are ``start, end``
    character positions in ``text``. Turns are ordered by number, then role and
    text, nulls first; repeated rows are repeated turns. A null role takes part as
    the user ``unknown`` but gets no rendering of its own; a null text is an empty
    turn; rows without ``conv_id`` belong to no dialogue and are left out.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("said"))
    speakers = said.where("role is not null").select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    head = F.when(own, F.lit("<|assistant|>\n")).otherwise(F.concat(
        F.lit("<|user name="), F.replace(_plain(F.coalesce("role", F.lit("unknown"))), F.lit("|>"), F.lit("| >")), F.lit("|>\n")))
    lines = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        F.struct("turn", "role", "said", head.alias("head"),
                 F.concat(_plain(F.col("said")), F.lit(END)).alias("body"), own.alias("own")).alias("line"))
    parts = lines.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("line")).alias("lines"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, line: Column) -> Column:
        begin = state["at"] + F.length(line["head"])
        end = begin + F.length(line["body"])
        return F.struct(end.alias("at"), F.when(line["own"], F.array_append(
            state["spans"], F.struct(begin.alias("start"), end.alias("end")))).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "conv_id", "speaker", "part", F.size("lines").alias("n_turns"),
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.aggregate("lines", start, step)["spans"].alias("train_spans"))
