"""Parsing model replies into prediction objects, as column expressions.

A reply is free text. The prediction is the first ``{...}`` in it that holds
no inner brace and mentions ``"patient_id"``; it counts only if it is strict
JSON. Later candidates are never tried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# First brace-delimited span without inner braces that names "patient_id".
PREDICTION_OBJECT_PATTERN = r'\{[^{}]*"patient_id"[^{}]*\}'

UNKNOWN = "UNKNOWN"
EXPIRED = "EXPIRED"
SURVIVED = "SURVIVED"


def prediction_candidate(reply: Column) -> Column:
    """The first candidate object text in the reply, or null."""
    found = F.regexp_extract(reply, PREDICTION_OBJECT_PATTERN, 0)
    return F.when(found != "", found)


def prediction_variant(reply: Column) -> Column:
    """The candidate parsed as strict JSON (a VARIANT), or null.

    ``try_parse_json`` rejects trailing commas, single quotes, duplicate keys,
    NaN and raw control characters, as a strict JSON reader does.
    """
    return F.try_parse_json(prediction_candidate(reply))


@dataclass(frozen=True)
class ParsedReply:
    parsed: Column
    predicted: Column
    key_factors: Column
    known: Column


def parse_reply(reply: Column) -> ParsedReply:
    """Prediction fields of a reply.

    ``predicted`` is the ``prediction`` field as text, ``UNKNOWN`` when the
    field is absent, JSON null or the reply does not parse. ``key_factors``
    is its list of strings, else empty. ``known`` marks parsed replies whose
    prediction field is present and not null.
    """
    return parse_variant(prediction_variant(reply))


def parse_variant(v: Column) -> ParsedReply:
    """:func:`parse_reply` over an already parsed candidate (see :func:`prediction_variant`).

    Materialise the variant in its own column first when several fields are
    read, so each reply is parsed once.
    """
    raw_prediction = F.try_variant_get(v, "$.prediction", "string")
    factors = F.try_variant_get(v, "$.key_factors", "array<string>")
    parsed = v.isNotNull()
    return ParsedReply(
        parsed=parsed,
        predicted=F.coalesce(raw_prediction, F.lit(UNKNOWN)),
        key_factors=F.coalesce(factors, F.array().cast("array<string>")),
        known=parsed & raw_prediction.isNotNull(),
    )
