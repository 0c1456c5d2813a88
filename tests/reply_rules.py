"""A plain-Python restatement of the reply rules, used as a brute-force check."""

from __future__ import annotations

import json
import re

PATTERN = re.compile(r'\{[^{}]*"patient_id"[^{}]*\}')


def _strict(text: str):
    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=no_duplicates, parse_constant=no_constants)


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def parse(reply):
    """(parsed, predicted, key_factors, known) for one reply."""
    if reply is None:
        return False, "UNKNOWN", [], False
    m = PATTERN.search(reply)
    if not m:
        return False, "UNKNOWN", [], False
    try:
        obj = _strict(m.group())
    except ValueError:
        return False, "UNKNOWN", [], False
    pred = obj.get("prediction")
    factors = obj.get("key_factors")
    if isinstance(factors, list) and all(not isinstance(x, (list, dict)) for x in factors):
        factors = [None if x is None else _text(x) for x in factors]
    else:
        factors = []
    return True, ("UNKNOWN" if pred is None else _text(pred)), factors, pred is not None
