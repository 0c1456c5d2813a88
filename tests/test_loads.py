"""Loading answers and files, joining long lists, and reading saved step outputs back."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from staykit.operators.filters import FilterError, filter_rows
from staykit.operators.inference import ModelStep
from staykit.plans.content import save_step_outputs, step_output_rows
from staykit.sources.catalog import read_source
from staykit.sources.csv_io import write_csv_table
from staykit.sources.payloads import load_payloads

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_unreadable_payloads_are_kept_with_their_key(spark, tmp_path):
    # Made-up answers, some of them broken on purpose.
    answers = {
        '[{"id": 1, "name": "a"}]': 1, '{"id": 2, "name": null}': 1, ' [{"id": 3}, {"id": 4, "name": "x"}] ': 2, "[]": "empty",
        " [ ] ": "empty", "": "empty", " \n\t": "empty", None: "empty", '[{"id": 1}': "unreadable", "{'id': 1}": "unreadable",
        "Error: not loaded": "unreadable", "[1, 2]": "unreadable", '[{"id": 5}, 6]': "unreadable", "7": "unreadable",
        '"text"': "unreadable", "null": "unreadable", '[{"id": 1},]': "unreadable", "[null]": "unreadable", "{}": 1}
    made = spark.createDataFrame(list(enumerate(answers)), "key long, payload string")
    report = {r.key: r for r in load_payloads(made, str(tmp_path / "out"), SCHEMA, "key").collect()}
    for i, (text, want) in enumerate(answers.items()):
        status, n = ("loaded", want) if isinstance(want, int) else (want, 0)
        assert (report[i].status, report[i].records, report[i].answer) == (status, n, text if want == "unreadable" else None), text
    loaded = spark.read.parquet(str(tmp_path / "out" / "records"))
    assert sorted(map(str, (tuple(r) for r in loaded.collect()))) == sorted(
        map(str, [(1, "a"), (2, None), (3, None), (4, "x"), (None, None)]))
    kept = spark.read.parquet(str(tmp_path / "out" / "unreadable")).collect()
    assert {(r.key, r.answer) for r in kept} == {(i, t) for i, (t, w) in enumerate(answers.items()) if w == "unreadable"}


def test_a_list_may_be_a_table(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", 2.0), (None, None, None), (3, "a", 3.0)], "n long, s string, x double")
    for column, values, kind in (("n", [1, 3, 3, None, 9], "long"), ("s", ["a", None], "string"), ("x", [2, 3], "int"),
                                 ("n", ["1"], "string"), ("s", [1], "long")):
        table = spark.createDataFrame([(v,) for v in values], f"v {kind}")
        assert filter_rows(df, column, "in", table).exceptAll(filter_rows(df, column, "in", values)).count() == 0
        assert filter_rows(df, column, "in", table).count() == filter_rows(df, column, "in", values).count()
    with pytest.raises(FilterError):
        filter_rows(df, "other", "in", df)


def test_large_files_without_line_breaks_in_fields_are_split(spark, small_dir, tmp_path):
    labs = read_source(spark, small_dir, "lab_results")
    write_csv_table(labs.coalesce(1), str(tmp_path / "lab_results.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, split = (read_source(spark, str(tmp_path), "lab_results", "csv", lines) for lines in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(labs).count() == labs.exceptAll(split).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_saved_outputs_read_back(spark, tmp_path):
    steps = [ModelStep("article", "topictext"), ModelStep("image", "article", output="binary")]
    wide = spark.createDataFrame([(1, "Überschrift", bytearray(b"\x00\xff")), (2, None, None)], "topicid long, article string, image binary")
    save_step_outputs(step_output_rows(wide, steps), str(tmp_path / "outputs"))
    got = {(r.topicid, r.step): (r.media_type, r.payload) for r in spark.read.parquet(str(tmp_path / "outputs")).collect()}
    assert got.keys() == {(i, s) for i in (1, 2) for s in ("article", "image")}
    assert got[1, "article"][1].decode() == "Überschrift" and got[1, "image"][1] == b"\x00\xff"
    assert got[1, "article"][0] != got[1, "image"][0] and got[2, "image"][1] is None
