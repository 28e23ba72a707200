"""Each job against its equivalent SQL, on the smallest scale and on the odd-rows copy."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck
from frames import assert_same_rows
from exitwatch.plans import features_sql, jobs, labels_sql, panels_sql

CASES = [
    (jobs.finance_panel, panels_sql.FINANCE_PANEL_SQL, ["unitid", "year"]),
    (jobs.enrollment_panel, panels_sql.ENROLLMENT_PANEL_SQL, ["unitid", "year"]),
    (jobs.model_ready_panel, panels_sql.MODEL_READY_PANEL_SQL, ["unitid", "year"]),
    (jobs.proxy_lineage, panels_sql.PROXY_LINEAGE_SQL, ["unitid", "year"]),
    (jobs.labeled_panel, labels_sql.LABELED_PANEL_SQL, ["unitid", "year"]),
    (jobs.directory_exit_signals, labels_sql.DIRECTORY_EXIT_SIGNALS_SQL, ["unitid"]),
    (jobs.excluded_entities, labels_sql.EXCLUDED_ENTITIES_SQL, ["unitid"]),
    (jobs.exit_years, labels_sql.EXIT_YEARS_SQL, ["unitid"]),
    (jobs.cohort_labels, labels_sql.COHORT_LABELS_SQL, ["unitid", "as_of_year"]),
    (jobs.entity_label_rollup, labels_sql.ENTITY_LABEL_ROLLUP_SQL, ["unitid"]),
    (jobs.directory_merged, labels_sql.DIRECTORY_MERGED_SQL, ["unitid"]),
    (jobs.directory_snapshot_diff, labels_sql.DIRECTORY_SNAPSHOT_DIFF_SQL, ["unitid"]),
    (jobs.finance_features, features_sql.FINANCE_FEATURES_SQL, ["unitid", "as_of_year"]),
    (jobs.enrollment_features, features_sql.ENROLLMENT_FEATURES_SQL, ["unitid", "as_of_year"]),
    (jobs.per_capita_features, features_sql.PER_CAPITA_FEATURES_SQL, ["unitid", "as_of_year"]),
    (jobs.multi_cohort_matrix, features_sql.MULTI_COHORT_MATRIX_SQL, ["unitid", "as_of_year"]),
    (jobs.inference_matrix, features_sql.INFERENCE_MATRIX_SQL, ["unitid", "as_of_year"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_equivalent_sql(spark, dataset, job, sql, keys):
    folder = data_dir(dataset)
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(actual, expected, keys)
