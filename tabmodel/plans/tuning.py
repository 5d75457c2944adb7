"""Cross-validation and setting searches of the study's classifiers.

Every classifier is validated through :func:`out_of_fold`: it is fitted
afresh on all folds but one and predicts the fold left out, so each row gets
one prediction from a fit that never saw it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.operators import forest
from tabmodel.operators.clean import numeric_columns
from tabmodel.operators.knn import grid_votes, nearest_neighbours, vote
from tabmodel.operators.metrics import confusion_counts, holdout_scores, rates, roc_auc
from tabmodel.operators.relational import merge_tables
from tabmodel.operators.split import stratified_folds
from tabmodel.plans import knn_study, models
from tabmodel.plans.prepare import AREA_KEY, LABEL, LABEL_SOURCE, OBESITY_THRESHOLD, ROW_ID, clean_survey, row_key
from tabmodel.plans.study import KEY, Study
from tabmodel.session import materialize, output_dir, run_concurrently, write_table

AREA_CODE = "GEO_ID"
PREDICTION = [KEY, LABEL, "probability", "prediction"]
FOREST_SEARCH_FOLDS = 3
# Forest candidates in tie-break order: (trees, depth), depth 0 meaning unlimited.
FOREST_SETTINGS = [(trees, depth) for trees in (50, 100) for depth in (5, 10, 0)]
# Kernel candidates: the linear kernel has no gamma.
KERNEL_SETTINGS = ([("linear", c, "none") for c in models.SVM_C_VALUES]
                   + [(k, c, g) for k in ("poly", "rbf") for c in models.SVM_C_VALUES for g in models.SVM_GAMMAS])

# Fits on the first table and predicts the second: rk, Obese, probability, prediction.
FitPredict = Callable[[DataFrame, DataFrame], DataFrame]


def out_of_fold(rows: DataFrame, folds: int, fit_predict: FitPredict) -> DataFrame:
    """Predictions of every row by a fit on the other folds, with ``fold``."""
    def one(f: int) -> DataFrame:
        fitted, left_out = rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f)
        predicted = fit_predict(fitted, left_out).select(*PREDICTION)
        return materialize(predicted.withColumn("fold", F.lit(f)))

    return reduce(DataFrame.unionByName, run_concurrently([lambda f=f: one(f) for f in range(folds)]))


def knn_classifier(feats: list[str], k: int, weights: str) -> FitPredict:
    def fit_predict(train: DataFrame, test: DataFrame) -> DataFrame:
        votes = vote(nearest_neighbours(test, train, KEY, feats, LABEL, k), k, weights)
        return test.select(KEY, LABEL).join(votes.withColumnRenamed("query_key", KEY), KEY)
    return fit_predict


def svm_classifier(study: Study, feats: list[str], c: float, gamma: str) -> FitPredict:
    return lambda train, test: models.svm_fit_predict(study, train, test, feats, c, gamma)


def forest_classifier(feats: list[str], trees: int = models.FOREST_TREES, depth: int = 0) -> FitPredict:
    """``depth`` 0 means unlimited."""
    def fit_predict(train: DataFrame, test: DataFrame) -> DataFrame:
        model = forest.fit_forest(train, KEY, feats, LABEL, trees, models.FOREST_SEED, depth or forest.MAX_DEPTH)
        return forest.forest_probabilities(model, test, feats, [KEY, LABEL])
    return fit_predict


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fold-mean accuracy, precision, recall and F1 and pooled AUC of neighbours, SVM and forest.

    All three use the same five folds.  The out-of-fold predictions are written too.
    """
    study = Study(spark, folder)
    feats = study.features()
    rows = study.with_folds(knn_study.CV_FOLDS)
    classifiers = {
        "knn": knn_classifier(feats, knn_study.BASELINE_K, "uniform"),
        "svm": svm_classifier(study, feats, models.SVM_BASELINE_C, models.SVM_BASELINE_GAMMA),
        "random_forest": forest_classifier(feats),
    }
    parts = [out_of_fold(rows, knn_study.CV_FOLDS, c).withColumn("model", F.lit(m)) for m, c in classifiers.items()]
    predictions = write_table(reduce(DataFrame.unionByName, parts), f"{study.out}/out_of_fold_predictions")
    per_fold = rates(confusion_counts(predictions, LABEL, "prediction", ["model", "fold"]), ["model", "fold"])
    means = per_fold.groupBy("model").agg(*[F.avg(m).alias(m) for m in ("accuracy", "precision", "recall", "f1")])
    auc = roc_auc(predictions, LABEL, "probability", ["model"])
    return means.join(auc, "model").select("model", "accuracy", "precision", "recall", "f1", "auc")


def forest_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold F1 and accuracy of forests of 50 or 100 trees and depth 5, 10 or unlimited (0)."""
    study = Study(spark, folder)
    feats = study.features()
    rows = materialize(study.with_folds(FOREST_SEARCH_FOLDS))
    found = []
    for i, (trees, depth) in enumerate(FOREST_SETTINGS):
        predicted = out_of_fold(rows, FOREST_SEARCH_FOLDS, forest_classifier(feats, trees, depth))
        per_fold = rates(confusion_counts(predicted, LABEL, "prediction", ["fold"]), ["fold"])
        means = per_fold.agg(F.avg("f1").alias("f1"), F.avg("accuracy").alias("accuracy")).first()
        found.append((trees, depth, means["f1"], means["accuracy"], i))
    found.sort(key=lambda r: (-round(r[2], 12), r[4]))
    return spark.createDataFrame([(*r[:4], rank) for rank, r in enumerate(found, start=1)],
                                 "n_trees int, max_depth int, mean_f1 double, mean_accuracy double, rank int")


def drawn_settings(n_iter: int, seed: int) -> list[tuple[str, float, str]]:
    """The first ``n_iter`` kernel settings in the order of the MD5 of 'seed:kernel:C:gamma'."""
    def digest(setting: tuple[str, float, str]) -> str:
        kernel, c, gamma = setting
        return hashlib.md5(f"{seed}:{kernel}:{c:g}:{gamma}".encode()).hexdigest()
    return sorted(KERNEL_SETTINGS, key=digest)[:n_iter]


def svm_kernel_search(spark: SparkSession, folder: str, n_iter: int = 6, seed: int = 42) -> DataFrame:
    """Mean three-fold F1 of a seeded random draw from 15 linear, polynomial and RBF settings."""
    study = Study(spark, folder)
    settings = drawn_settings(n_iter, seed)
    rows = materialize(study.with_folds(models.SVM_SEARCH_FOLDS))
    counts = models.svm_fold_counts(rows, study.features(), settings)
    ranked = [(*settings[i], i + 1, f1, rank)
              for rank, (i, f1) in enumerate(models.by_mean_f1(counts, settings), start=1)]
    return spark.createDataFrame(ranked, "kernel string, C double, gamma string, draw int, mean_f1 double, rank int")


def _tuned_neighbours(train: DataFrame, feats: list[str]) -> tuple[int, str]:
    """Neighbour count and weighting with the best mean five-fold F1 over the training rows.

    Counts that exceed the rows some fold leaves to fit on are not candidates.
    """
    rows = materialize(stratified_folds(train, F.col(KEY), LABEL, knn_study.CV_FOLDS))
    sizes = [r["count"] for r in rows.groupBy("fold").count().collect()]
    max_k = min(knn_study.GRID_MAX_K, sum(sizes) - max(sizes))
    neighbours = nearest_neighbours(rows, rows, KEY, feats, LABEL, max_k, group="fold")
    votes = grid_votes(neighbours, max_k, knn_study.WEIGHTINGS).withColumnRenamed("query_key", KEY)
    scores = knn_study.grid_scores(knn_study.fold_metrics(votes.join(rows.select(KEY, LABEL, "fold"), KEY)))
    return knn_study.chosen(scores, "f1")


def compare_models_train_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of the five classifiers, every setting chosen on training rows alone."""
    study = Study(spark, folder)
    feats = study.features()
    rows = study.with_split()
    train = materialize(rows.filter(~F.col("is_test")))
    k, weights = _tuned_neighbours(train, feats)
    inner = materialize(stratified_folds(train, F.col(KEY), LABEL, models.SVM_SEARCH_FOLDS))
    counts = models.svm_fold_counts(inner, feats, models.SVM_SETTINGS)
    _, c, gamma = models.SVM_SETTINGS[models.by_mean_f1(counts, models.SVM_SETTINGS)[0][0]]

    base_k, base_c, base_gamma = knn_study.BASELINE_K, models.SVM_BASELINE_C, models.SVM_BASELINE_GAMMA
    near = knn_study.shared_neighbours(study, feats, base_k, k)
    scores = holdout_scores(models.side_by_side({
        "knn_baseline": knn_study.holdout_predictions(study, feats, base_k, "uniform", neighbours=near),
        "knn_tuned": knn_study.holdout_predictions(study, feats, k, weights, neighbours=near),
        "svm_baseline": models.svm_baseline_predictions(spark, folder),
        "svm_tuned": models.fitted_svm_predictions(study, c, gamma),
        "random_forest": models.random_forest_predictions(spark, folder),
    }), LABEL, "prediction", "probability", ["model"])
    settings = spark.createDataFrame([
        ("knn_baseline", base_k, "uniform", None, None), ("knn_tuned", k, weights, None, None),
        ("svm_baseline", None, None, base_c, base_gamma), ("svm_tuned", None, None, c, gamma),
        ("random_forest", None, None, None, None),
    ], "model string, n_neighbors int, weights string, C double, gamma string")
    return settings.join(scores, "model")


def predict_unlabelled_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Obesity label of the areas without a published rate, by a forest on access and survey figures.

    Survey rows that share name and area code give one row with their mean probability.
    """
    study = Study(spark, folder)
    _, survey, health = study.raw()
    areas = merge_tables([study.rollup(), clean_survey(survey)], AREA_KEY)
    areas = write_table(areas, f"{study.out}/areas")
    feats = numeric_columns(areas, [])
    rate = F.col(LABEL_SOURCE)
    known = health.filter(rate.isNotNull() & ~F.isnan(rate)).select(
        AREA_KEY, ROW_ID, F.when(rate >= OBESITY_THRESHOLD, 1).otherwise(0).alias(LABEL))
    train = areas.join(known, AREA_KEY)
    train = materialize(train.withColumn(KEY, row_key(train)))
    model = forest.fit_forest(train, KEY, feats, LABEL, models.FOREST_TREES, models.FOREST_SEED)
    unknown = areas.join(known, AREA_KEY, "left_anti")
    predicted = forest.forest_probabilities(model, unknown, feats, [AREA_KEY, AREA_CODE])
    out = predicted.groupBy(AREA_KEY, AREA_CODE).agg(F.avg("probability").alias("probability"))
    out = out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))
    return write_table(out, f"{study.out}/unlabelled_areas")
