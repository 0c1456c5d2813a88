"""The feature table and its family of jobs, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from rowcheck import assert_same_rows, duck
from staykit.plans import feature_jobs as J

CASES = [
    ("stay_features", J.stay_features, J.STAY_FEATURES_SQL),
    ("masked_features", J.masked_feature_table, J.MASKED_FEATURES_SQL),
    ("vital_stats", J.vital_stats_report, J.VITAL_STATS_SQL),
    ("lab_summary", J.lab_summary_report, J.LAB_SUMMARY_SQL),
    ("outcome_dedup", J.outcome_dedup_report, J.OUTCOME_DEDUP_SQL),
    ("features_without_optional_sources", J.features_without_optional_sources,
     J.FEATURES_WITHOUT_OPTIONAL_SOURCES_SQL),
    ("cohort_features", J.cohort_feature_rows, J.COHORT_FEATURES_SQL),
    ("stay_lookup", J.stay_lookup, J.STAY_LOOKUP_SQL),
    ("filter_compare", J.filter_compare, J.FILTER_COMPARE_SQL),
    ("filter_contains", J.filter_contains, J.FILTER_CONTAINS_SQL),
    ("filter_in", J.filter_in, J.FILTER_IN_SQL),
    ("feature_head", J.feature_head, J.FEATURE_HEAD_SQL),
    ("stay_ids", J.stay_ids, J.STAY_IDS_SQL),
    ("feature_table_describe", J.feature_table_describe, J.FEATURE_TABLE_DESCRIBE_SQL),
    ("flag_prevalence", J.flag_prevalence, J.FLAG_PREVALENCE_SQL),
    ("feature_null_profile", J.feature_null_profile, J.FEATURE_NULL_PROFILE_SQL),
    ("stay_features_csv_export", J.stay_features_csv_export, J.STAY_FEATURES_SQL),
    ("first_day_vitals", J.first_day_vitals, J.FIRST_DAY_VITALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), duck(source_dir).execute(sql).fetchall())
