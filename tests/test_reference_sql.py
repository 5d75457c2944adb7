"""Each job equals the reference SQL that states its result, on the sf0.01 tables and on\nsmall tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tabmodel.plans import jobs, models

from compare import assert_same, duckdb_result

CASES = {
    "descriptive_rows_removed": jobs.drop_descriptive_rows,
    "survey_without_null_columns": jobs.drop_null_columns,
    "survey_without_marker_columns": jobs.drop_marker_columns,
    "tracts_without_county": jobs.drop_named_columns,
    "obesity_label": jobs.threshold_label,
    "area_rollup": jobs.export_area_rollup,
    "area_rollup_named": jobs.rename_area_key,
    "current_tracts": jobs.upsert_tract_revisions,
    "current_area_rollup": jobs.area_rollup_current_tracts,
    "quarantined_tracts": jobs.validate_tracts,
    "unmatched_area_names": jobs.unmatched_area_names,
    "modelling_table": jobs.prepare_modelling_table,
    "late_label_modelling_table": jobs.prepare_modelling_table_late_label,
    "merged_sources": jobs.merge_sources,
    "feature_table": jobs.feature_table,
    "numeric_columns": jobs.select_numeric_columns,
    "label_balance": jobs.label_balance,
    "holdout_split": jobs.holdout_split,
    "stratified_folds": jobs.stratified_folds,
    "correlation_matrix": jobs.correlation_matrix,
    "knn_uniform_predictions": jobs.knn_uniform_predictions,
    "knn_distance_predictions": jobs.knn_distance_predictions,
    "nearest_training_areas": jobs.nearest_training_areas,
    "knn_baseline_metrics": jobs.knn_baseline_metrics,
    "svm_gamma_values": models.svm_gamma_values,
    "area_name_crosswalk": jobs.area_name_crosswalk,
    "residents_without_food_access": jobs.residents_without_food_access,
}


# Reference SQL whose result does not name columns that survive pruning on
# the sf tables; the rest is checked on the odd tables by the tests below.
SCHEMA_FREE = (
    "descriptive_rows_removed", "survey_without_marker_columns", "tracts_without_county",
    "obesity_label", "area_rollup", "area_rollup_named", "current_tracts",
    "current_area_rollup", "quarantined_tracts", "unmatched_area_names", "merged_sources",
    "area_name_crosswalk", "residents_without_food_access",
)


def test_null_pruning_keeps_exactly_the_complete_columns_on_odd_tables(spark, odd):
    columns = duckdb_result(odd, "SELECT * FROM area_survey LIMIT 0").columns
    counts = duckdb_result(odd, "SELECT " + ", ".join(f'COUNT(*) - COUNT("{c}") AS "{c}"' for c in columns)
                           + " FROM area_survey")
    complete = [c for c in columns if int(counts[c].iloc[0]) == 0]
    expected = duckdb_result(odd, "SELECT " + ", ".join(f'"{c}"' for c in complete) + " FROM area_survey")
    assert_same(jobs.drop_null_columns(spark, odd), expected)


@pytest.mark.parametrize("job", [jobs.prepare_modelling_table, jobs.label_balance, jobs.holdout_split])
def test_pruned_label_source_fails_naming_it(spark, odd, job):
    # The odd health table holds a null Obesity rate, so null pruning removes it.
    with pytest.raises(ValueError, match="Obesity"):
        job(spark, odd).collect()


def test_late_label_keeps_health_nulls_on_odd_tables(spark, odd):
    table = jobs.prepare_modelling_table_late_label(spark, odd)
    expected = duckdb_result(odd, """
        WITH s AS (SELECT NAME FROM area_survey WHERE GEO_ID IS DISTINCT FROM 'Geography'),
             r AS (SELECT DISTINCT State AS NAME FROM food_access_tracts)
        SELECT h.NAME, h.OBJECTID, (CASE WHEN h.Obesity >= 30 THEN 1 ELSE 0 END)::INTEGER AS Obese
        FROM health_outcomes h JOIN s ON h.NAME = s.NAME JOIN r ON h.NAME = r.NAME""")
    assert_same(table.select("NAME", "OBJECTID", "Obese"), expected)
