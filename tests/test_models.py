"""Learned models: the properties their results must hold on the study tables.

Scores of the SVM and the forest are learned, so these tests check ranges,
monotone probabilities, consistent ranks and agreement between jobs that
must return the same rows, not fixed values.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tabmodel.operators.metrics import holdout_scores, roc_points
from tabmodel.plans import jobs, models
from tabmodel.plans.study import Study
from tabmodel.plans.prepare import LABEL

from compare import assert_same

METRICS = ("accuracy", "precision", "recall", "auc")


def _in_unit_interval(rows, names):
    for r in rows:
        for n in names:
            assert r[n] is None or 0.0 <= r[n] <= 1.0, (n, r[n])


def test_forest_predictions_cover_the_test_rows(spark, sf001):
    preds = models.random_forest_predictions(spark, sf001)
    assert preds.columns == ["NAME", "OBJECTID", "Obese", "probability", "prediction"]
    test_rows = Study(spark, sf001).split().filter("is_test").count()
    rows = preds.collect()
    assert len(rows) == test_rows
    assert preds.select("NAME", "OBJECTID").distinct().count() == test_rows
    _in_unit_interval(rows, ["probability"])
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)


def test_forest_importances_sum_to_one_and_rank(spark, sf001):
    imps = models.feature_importances(spark, sf001).collect()
    assert {r["feature"] for r in imps} == set(Study(spark, sf001).features())
    assert sum(r["importance"] for r in imps) == pytest.approx(1.0)
    top = models.top5_importances(spark, sf001).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True)
    assert values[0] == pytest.approx(max(r["importance"] for r in imps))


def test_svm_probabilities_follow_the_score(spark, sf001):
    preds = models.svm_baseline_predictions(spark, sf001)
    assert preds.columns == ["NAME", "OBJECTID", "Obese", "score", "probability", "prediction"]
    rows = sorted(preds.collect(), key=lambda r: r["score"])
    assert len(rows) == Study(spark, sf001).split().filter("is_test").count()
    _in_unit_interval(rows, ["probability"])
    probs = [r["probability"] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(probs, probs[1:]))
    assert all(r["prediction"] == int(r["score"] > 0) for r in rows)


def test_svm_search_ranks_follow_mean_f1(spark, sf001):
    search = models.svm_random_search(spark, sf001).collect()
    assert len(search) == 6
    assert {(r["C"], r["gamma"]) for r in search} == {(c, g) for c in (0.1, 1.0, 10.0) for g in ("scale", "auto")}
    _in_unit_interval(search, ["mean_f1"])
    by_rank = sorted(search, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == [1, 2, 3, 4, 5, 6]
    f1s = [r["mean_f1"] for r in by_rank]
    assert all(a >= b - 1e-12 for a, b in zip(f1s, f1s[1:]))
    tuned = models.svm_tuned_holdout_metrics(spark, sf001).first()
    assert (tuned["C"], tuned["gamma"]) == (by_rank[0]["C"], by_rank[0]["gamma"])
    _in_unit_interval([tuned], METRICS)


def test_compare_models_knn_rows_equal_their_own_jobs(spark, sf001):
    table = models.compare_models(spark, sf001)
    rows = {r["model"]: r for r in table.collect()}
    assert set(rows) == {"knn_baseline", "knn_tuned", "svm_baseline", "svm_tuned", "random_forest"}
    _in_unit_interval(rows.values(), METRICS)
    base = jobs.knn_baseline_metrics(spark, sf001).toPandas()
    assert_same(table.filter("model = 'knn_baseline'").drop("model"), base[list(METRICS)])
    tuned = jobs.knn_tuned_holdout_metrics(spark, sf001).toPandas()
    assert_same(table.filter("model = 'knn_tuned'").drop("model"), tuned[list(METRICS)])


def test_knn_report_stages(spark, sf001):
    report = jobs.knn_report(spark, sf001)
    rows = {r["stage"]: r for r in report.collect()}
    assert list(rows) == ["baseline_holdout", "tuned_cross_validated", "tuned_holdout"]
    assert (rows["baseline_holdout"]["n_neighbors"], rows["baseline_holdout"]["weights"]) == (5, "uniform")
    tuned = (rows["tuned_cross_validated"]["n_neighbors"], rows["tuned_cross_validated"]["weights"])
    assert tuned == (rows["tuned_holdout"]["n_neighbors"], rows["tuned_holdout"]["weights"])
    assert 1 <= tuned[0] <= 20 and tuned[1] in ("uniform", "distance")
    _in_unit_interval(rows.values(), METRICS)


def test_forest_beats_chance_at_scale(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    auc = models.random_forest_holdout_metrics(spark, folder).first()["auc"]
    assert auc > 0.6
    preds = models.random_forest_predictions(spark, folder)
    assert preds.filter(F.col(LABEL).isNull()).count() == 0


def test_split_and_folds_keep_repeated_rows_single(spark, odd):
    study = Study(spark, odd, "late")
    n = study.table().count()
    assert study.with_split().count() == n and study.with_folds(5).count() == n
    assert study.table().select("rk").distinct().count() == n


def test_curves_and_scores_do_not_predict_again(spark):
    predicted = spark.sparkContext.accumulator(0)

    def predict(batches):
        for pdf in batches:
            predicted.add(len(pdf))
            yield pdf

    rows = spark.createDataFrame([(i % 2, i / 40, int(i > 20)) for i in range(40)], f"{LABEL} int, probability double, prediction int")
    found = models.side_by_side({"a": rows.mapInPandas(predict, rows.schema), "b": rows})
    assert roc_points(found, LABEL, "probability", ["model"]).count() == 80
    assert {r["model"] for r in holdout_scores(found, LABEL, "prediction", "probability", ["model"]).collect()} == {"a", "b"}
    assert predicted.value == 40
