"""Validating raw sources against their declared schemas and row rules.

Each source has a declared schema and a list of named row rules. A rule is
a boolean column that is true when a row *breaks* it. Rows breaking any rule
are quarantined with the names of the rules they break and the row as JSON,
partitioned by source; the summary reports, per source and rule, how many
rows were checked and how many broke it. Schema drift (a missing column or
a different type) is reported as its own finding.

Row rules are projections evaluated in the scan's stage; the one cross-table
rule (a stay id missing from the stay table) first looks up each distinct
id of a source, then joins the source with the few ids not found.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.numeric import PLAIN_DECIMAL_PATTERN
from staykit.session import work_folder
from staykit.sources.schemas import KEY


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def _outside(c: str, low: float, high: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))


def _not_number_text(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(PLAIN_DECIMAL_PATTERN)


def _missing(c: str) -> Column:
    return F.col(c).isNull()


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _bad_double(c: str) -> Column:
    return F.col(c).isNotNull() & (F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf")))


def _not_in(c: str, allowed: Sequence[str]) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(list(allowed))


def _coded(c: str, low: int, high: int) -> Column:
    """A code outside [low, high] that is not the -1 missing marker."""
    return F.col(c).isNotNull() & (F.col(c) != -1) & ((F.col(c) < low) | (F.col(c) > high))


def source_rules() -> dict[str, list[Rule]]:
    """The row rules of each clinical source."""
    return {
        "stays": [
            Rule("key_missing", _missing(KEY)),
            Rule("age_out_of_range", _outside("age", 0, 90)),
            Rule("gender_not_canonical", F.col("gender").isNotNull()
                 & ~F.col("gender").isin("Female", "Male", "Other", "Unknown")),
            Rule("height_implausible_cm", _outside("admissionheight", 100, 250)),
            Rule("weight_implausible_kg", _outside("admissionweight", 20, 400)),
            Rule("discharge_before_admission", F.col("unitdischargeoffset") < 0),
        ],
        "stay_outcomes": [
            Rule("key_missing", _missing(KEY)),
            Rule("version_unknown", _not_in("apacheversion", ["IV", "IVa"])),
            Rule("icu_mortality_not_canonical", _not_in("actualicumortality", ["ALIVE", "EXPIRED"])),
            Rule("hospital_mortality_not_canonical",
                 _not_in("actualhospitalmortality", ["ALIVE", "EXPIRED"])),
            Rule("icu_stay_length_invalid", _missing("actualiculos") | (F.col("actualiculos") < 0)),
            Rule("predicted_mortality_out_of_range", F.col("predictedicumortality").isNotNull()
                 & (F.col("predictedicumortality") != -1)
                 & ((F.col("predictedicumortality") < 0) | (F.col("predictedicumortality") > 1))),
        ],
        "severity_vars": [
            Rule("key_missing", _missing(KEY)),
            *[Rule(f"{c}_not_flag", F.col(c).isNotNull() & ~F.col(c).isin(0, 1, -1))
              for c in ("intubated", "vent", "dialysis")],
            Rule("eyes_out_of_range", _coded("eyes", 1, 4)),
            Rule("motor_out_of_range", _coded("motor", 1, 6)),
            Rule("verbal_out_of_range", _coded("verbal", 1, 5)),
            *[Rule(f"{c}_not_finite", _bad_double(c))
              for c in ("urine", "wbc", "temperature", "heartrate", "meanbp", "creatinine",
                        "glucose", "bilirubin")],
        ],
        "lab_results": [
            Rule("key_missing", _missing(KEY)),
            Rule("name_missing", _missing("labname")),
            Rule("result_missing", _missing("labresult") | _bad_double("labresult")),
            Rule("result_text_not_numeric", _not_number_text("labresulttext")
                 | (F.col("labresulttext") == "")),
            Rule("unit_missing", _blank("labmeasurenamesystem")),
            Rule("loaded_before_drawn", F.col("loadedat") < F.col("labresulttime")),
        ],
        "vital_signs": [
            Rule("key_missing", _missing(KEY)),
            Rule("heartrate_invalid", _missing("heartrate") | _bad_double("heartrate")
                 | (F.col("heartrate") <= 0) | (F.col("heartrate") > 300)),
            Rule("temperature_not_numeric", _not_number_text("temperature")),
            Rule("offset_not_five_minute_step", F.col("observationoffset") % 5 != 0),
            Rule("loaded_before_observed", F.col("loadedat") < F.col("observationtime")),
        ],
    }


def schema_findings(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Names of schema problems: missing columns, changed types, undeclared columns."""
    found = {f.name: f.dataType for f in actual.fields}
    out = []
    for f in declared.fields:
        if f.name not in found:
            out.append(f"schema_column_missing:{f.name}")
        elif found[f.name] != f.dataType:
            out.append(f"schema_type_changed:{f.name}")
    out += [f"schema_column_undeclared:{n}" for n in found if n not in declared.fieldNames()]
    return out


def flag_rows(df: DataFrame, rules: Sequence[Rule], unknown_stays: DataFrame | None,
              key: str = KEY) -> DataFrame:
    """Adds ``failed_rules`` (array of broken rule names) to every row.

    ``unknown_stays`` holds each id once that names no stay.
    """
    if unknown_stays is not None:
        df = df.join(unknown_stays.select(key, F.lit(True).alias("__unknown_stay")), key, "left")
        rules = [*rules, Rule("stay_unknown", F.col("__unknown_stay"))]
    names = F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name)) for r in rules])
    return df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull())).drop("__unknown_stay")


SUMMARY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("rows_checked", T.LongType()),
    T.StructField("violations", T.LongType()),
])


def quarantine(spark: SparkSession, sources: Mapping[str, DataFrame],
               file_schemas: Mapping[str, T.StructType], declared: Mapping[str, T.StructType],
               path: str, rules: Mapping[str, Sequence[Rule]] | None = None,
               key: str = KEY) -> DataFrame:
    """Writes rows breaking any rule under ``path`` and returns the per-rule summary.

    ``sources`` are read with their declared schemas; ``file_schemas`` are
    the schemas the files actually carry, compared with ``declared``. Each
    source's rows are read once, to write its quarantined rows; the rows
    checked are a column-free count (answered from Parquet footers) and the
    rule counts are aggregated from the quarantined rows alone, so only one
    small row per rule reaches the driver.
    """
    rules = dict(rules or source_rules())
    stay_keys = sources.get("stays")
    summary: list[tuple] = []
    for name, df in sources.items():
        rule_names = [r.name for r in rules.get(name, [])]
        unknown = None
        if name != "stays" and stay_keys is not None and key in df.columns:
            rule_names.append("stay_unknown")
            # Written, so that its small size is known when the whole source is joined with it.
            unknown_path = work_folder(spark, f"unknown_stays_{name}")
            (df.select(key).where(F.col(key).isNotNull()).distinct()
             .join(stay_keys.select(key), key, "left_anti").write.parquet(unknown_path))
            unknown = spark.read.parquet(unknown_path)
        flagged = flag_rows(df, rules.get(name, []), unknown, key)
        bad = flagged.where(F.size("failed_rules") > 0).select(
            "failed_rules",
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        bad.write.mode("overwrite").parquet(f"{path}/source={name}")
        checked = df.count()
        broken = dict(spark.read.parquet(f"{path}/source={name}")
                      .select(F.explode("failed_rules").alias("rule"))
                      .groupBy("rule").count().collect())
        summary += [(name, r, checked, int(broken.get(r, 0))) for r in rule_names]
        summary += [(name, d, None, None)
                    for d in schema_findings(file_schemas[name], declared[name])]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
