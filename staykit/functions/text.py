"""Text column functions: keyword tests, name folding and prompt rendering."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a name, by Unicode rules (covers no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def contains_keyword(text: Column, keyword: str) -> Column:
    """Lower-cased text contains the keyword as plain text; null text gives null."""
    return F.lower(text).contains(keyword.lower())


def keyword_flag(text: Column, keyword: str) -> Column:
    """Like :func:`contains_keyword`, but null text counts as no match."""
    return F.coalesce(contains_keyword(text, keyword), F.lit(False))


def fold_name(text: Column) -> Column:
    """Lower-cased with surrounding white space removed; accents and inner spaces kept."""
    return F.lower(F.regexp_replace(text, _EDGE_SPACE, ""))


def render_template(template: str, **fields: Column) -> Column:
    """Fills ``{name}`` placeholders in ``template`` with columns.

    ``{{`` and ``}}`` stand for literal braces, as in Python format strings. A
    null field makes the whole result null, so a row with missing input is
    never sent to a model.
    """
    pieces: list[Column] = []
    for literal, name, spec, conv in string.Formatter().parse(template):
        if literal:
            pieces.append(F.lit(literal))
        if name is not None:
            if spec or conv:
                raise ValueError(f"placeholder {{{name}}} takes no format spec or conversion")
            if name not in fields:
                raise KeyError(f"template field {name!r} has no column")
            pieces.append(fields[name].cast("string"))
    return F.concat(*pieces) if pieces else F.lit("")
