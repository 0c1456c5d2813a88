"""Reply parsing, labels and model summaries, against plain-Python and DuckDB restatements."""

from __future__ import annotations

from collections import Counter

import pytest

from rowcheck import assert_same_rows, duck
from reply_rules import parse
from staykit.operators.scoring import parse_replies
from staykit.plans import scoring_jobs as S

# Made-up replies for the test, one per parsing rule.
REPLY_CASES = [
    ('{"patient_id": 1, "prediction": "SURVIVED", "key_factors": ["a", "b"]}',
     True, "SURVIVED", ["a", "b"]),
    ('Sure: {"patient_id": "2", "prediction": "EXPIRED"} Done.', True, "EXPIRED", []),
    ('{"result": {"patient_id": 2, "prediction": "expired"}}', True, "expired", []),
    ('{"patient_id": 3}', True, "UNKNOWN", []),
    ('{"patient_id": 3, "prediction": "EXPIRED", "why": {"x": 1}}', False, "UNKNOWN", []),
    ('{"patient_id": ID} {"patient_id": 4, "prediction": "EXPIRED"}', False, "UNKNOWN", []),
    ('{"patient_id": 4, "prediction": "EXPIRED",}', False, "UNKNOWN", []),
    ("{'patient_id': 4, 'prediction': 'EXPIRED'}", False, "UNKNOWN", []),
    ('{"patient_id": 4, "patient_id": 5, "prediction": "EXPIRED"}', False, "UNKNOWN", []),
    ('{"patient_id": 4, "prediction": NaN}', False, "UNKNOWN", []),
    ('{"patient_id": 4, "prediction": null, "key_factors": null}', True, "UNKNOWN", []),
    ('```json\n{"patient_id": 5,\n "prediction": "SURVIVED",\n "key_factors": ["x"]}\n```',
     True, "SURVIVED", ["x"]),
    ("no answer", False, "UNKNOWN", []),
    ("", False, "UNKNOWN", []),
    (None, False, "UNKNOWN", []),
]


def test_reply_cases(spark):
    df = spark.createDataFrame([(i, r) for i, (r, *_ ) in enumerate(REPLY_CASES)],
                               "i long, reply string")
    got = {r["i"]: r for r in parse_replies(df).collect()}
    for i, (reply, parsed, predicted, factors) in enumerate(REPLY_CASES):
        row = got[i]
        assert (row["parsed"], row["predicted"], list(row["key_factors"])) == \
            (parsed, predicted, factors), reply
        assert parse(reply)[:3] == (parsed, predicted, factors), reply


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parsing_matches_plain_python(spark, request, which):
    source_dir = request.getfixturevalue(which)
    rows = duck(source_dir).execute("SELECT replyid, reply FROM prediction_replies").fetchall()
    want = {rid: parse(reply) for rid, reply in rows}
    replies = spark.read.parquet(f"{source_dir}/prediction_replies.parquet")
    got = parse_replies(replies).select("replyid", "parsed", "predicted", "key_factors", "known")
    for r in got.collect():
        assert (r["parsed"], r["predicted"], list(r["key_factors"]), r["known"]) == \
            tuple(want[r["replyid"]]), r["replyid"]


def _labels(con):
    return dict(con.execute(S.STAY_LABELS_SQL).fetchall())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_prediction_scoring(spark, request, which):
    source_dir = request.getfixturevalue(which)
    con = duck(source_dir)
    labels = _labels(con)
    want = []
    for rid, sid, model, attempt, reply in con.execute(
            "SELECT replyid, patientunitstayid, model, attempt, reply FROM prediction_replies"
    ).fetchall():
        parsed, predicted, factors, _ = parse(reply)
        actual = labels.get(sid, "UNKNOWN")
        want.append((rid, sid, model, attempt, parsed, predicted, factors, actual,
                     predicted == actual, ", ".join(f for f in factors if f is not None),
                     None if reply is None else reply[:150]))
    assert_same_rows(S.prediction_scoring(spark, source_dir), want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_summaries_match_python(spark, request, which):
    source_dir = request.getfixturevalue(which)
    con = duck(source_dir)
    labels = _labels(con)
    latest = con.execute(S.LATEST_REPLIES_SQL).fetchall()
    assert_same_rows(S.latest_reply_rows(spark, source_dir), latest)

    acc, conf = Counter(), Counter()
    for sid, model, _rid, _att, _ts, reply in latest:
        _, predicted, _, _ = parse(reply)
        actual = labels.get(sid, "UNKNOWN")
        conf[(model, actual, predicted)] += 1
        if actual != "UNKNOWN":
            acc[(model, "scored")] += 1
            acc[(model, "right")] += predicted == actual
    models = {m for m, _ in acc} | {m for m, _, _ in conf}
    want_acc = [(m, acc[(m, "scored")], acc[(m, "right")],
                 acc[(m, "right")] / acc[(m, "scored")] if acc[(m, "scored")] else None)
                for m in models]
    assert_same_rows(S.prediction_accuracy(spark, source_dir), want_acc)
    assert_same_rows(S.prediction_confusion(spark, source_dir),
                     [(*k, v) for k, v in conf.items()])

    rate, factors = Counter(), Counter()
    for model, reply in con.execute("SELECT model, reply FROM prediction_replies").fetchall():
        parsed, predicted, fs, known = parse(reply)
        rate[(model, "replies")] += 1
        rate[(model, "parsed")] += parsed
        rate[(model, "known")] += known
        if parsed:
            for f in fs:
                factors[(model, predicted, f)] += 1
    want_rate = [(m, rate[(m, "replies")], rate[(m, "parsed")], rate[(m, "known")],
                  rate[(m, "parsed")] / rate[(m, "replies")])
                 for m in {m for m, _ in rate}]
    assert_same_rows(S.reply_parse_rate(spark, source_dir), want_rate)
    assert_same_rows(S.key_factor_count_report(spark, source_dir),
                     [(*k, v) for k, v in factors.items()])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_labels_and_conflicts_sql(spark, request, which):
    source_dir = request.getfixturevalue(which)
    con = duck(source_dir)
    assert_same_rows(S.outcome_labels(spark, source_dir), con.execute(S.OUTCOME_LABELS_SQL).fetchall())
    assert_same_rows(S.outcome_conflict_report(spark, source_dir),
                     con.execute(S.OUTCOME_CONFLICTS_SQL).fetchall())
