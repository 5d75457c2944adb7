"""Support vector machine, random forest, model comparison and the whole study.

All models use the study's features (numeric modelling columns except the
label and its source, unscaled), its holdout split and its folds.  Tuning
runs on all modelling rows and tuned models are refitted on the training
rows, as the study does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmodel.operators import forest, svm
from tabmodel.operators.metrics import confusion_counts, holdout_scores, roc_points
from tabmodel.operators.split import stratified_folds
from tabmodel.operators.stats import ranked
from tabmodel.plans import jobs, knn_study
from tabmodel.plans.prepare import AREA_KEY, LABEL, ROW_ID
from tabmodel.plans.study import KEY, Study
from tabmodel.session import materialize, output_dir, run_concurrently, write_table

SVM_BASELINE_C = 1.0
SVM_BASELINE_GAMMA = "scale"
# The random search's candidates: every C with every gamma rule, in tie-break order.
SVM_C_VALUES = (0.1, 1.0, 10.0)
SVM_GAMMAS = ("scale", "auto")
SVM_SEARCH_FOLDS = 3
CALIBRATION_FOLDS = 5
APPROXIMATE_LANDMARKS = 256
FOREST_TREES = 100
FOREST_SEED = 42
TOP_IMPORTANCES = 10
TOP_PRINTED = 5

_models: dict[tuple[str, str, str], object] = {}


def _remember(study: Study, name: str, build):
    slot = (study.spark.sparkContext.applicationId, study.out, name)
    if slot not in _models:
        _models[slot] = build()
    return _models[slot]


def _rows(study: Study) -> tuple[DataFrame, DataFrame, list[str]]:
    rows = study.with_split()
    return rows.filter(~F.col("is_test")), rows.filter("is_test"), study.features()


# ---------------------------------------------------------------- SVM

def _calibrated(study: Study, train: DataFrame, feats: list[str], c: float, gamma: str | float):
    """Fit on ``train``; calibrate a sigmoid on out-of-fold decisions of inner folds.

    The inner fits and the final fit are independent and run concurrently.
    """
    g = svm.resolve_gamma(train, feats, gamma)
    inner = materialize(stratified_folds(train, F.col(KEY), LABEL, CALIBRATION_FOLDS, name="_inner"))

    def held_out(f):
        model = svm.fit_svm(inner.filter(F.col("_inner") != f), KEY, feats, LABEL, c, g)
        return model.decision(inner.filter(F.col("_inner") == f), [KEY, LABEL])

    tasks = [lambda f=f: held_out(f) for f in range(CALIBRATION_FOLDS)]
    tasks.append(lambda: svm.fit_svm(train, KEY, feats, LABEL, c, g))
    *parts, final = run_concurrently(tasks)
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    sigmoid = svm.fit_sigmoid(materialize(scores), "score", LABEL)
    return final, sigmoid


def svm_fit_predict(study: Study, train: DataFrame, test: DataFrame, feats: list[str], c: float,
                    gamma: str | float) -> DataFrame:
    """rk, NAME, OBJECTID, Obese, score, probability, prediction of ``test`` by a fit on ``train``."""
    model, sig = _calibrated(study, train, feats, c, gamma)
    a, b = svm.increasing_sigmoid(sig)
    scored = model.decision(test, [KEY, AREA_KEY, ROW_ID, LABEL])
    return scored.select(KEY, AREA_KEY, ROW_ID, LABEL, "score",
                         svm.sigmoid_probability(F.col("score"), a, b).alias("probability"),
                         F.when(F.col("score") > 0, 1).otherwise(0).cast("int").alias("prediction"))


def svm_predictions(study: Study, c: float, gamma: str | float) -> DataFrame:
    """NAME, OBJECTID, Obese, score, probability, prediction for every test row."""
    train, test, feats = _rows(study)
    return svm_fit_predict(study, train, test, feats, c, gamma).drop(KEY)


def svm_fold_counts(rows: DataFrame, feats: list[str], settings: list[tuple[str, float, str]]) -> list[dict]:
    """Confusion counts of each (kernel, C, gamma) on each fold of ``rows``, fitted on the other folds.

    The kernel map depends on kernel, gamma and fold only, so settings that
    differ in C alone share it.  The fits are independent Spark jobs run by a
    bounded pool; each returns four counts.
    """
    maps: dict[tuple[str, str], list[float]] = {}
    for kernel, c, gamma in settings:
        maps.setdefault((kernel, gamma), []).append(c)

    def fit(kernel, gamma, penalties, f):
        fitted = svm.fit_svms(rows.filter(F.col("fold") != f), KEY, feats, LABEL, penalties, gamma, kernel=kernel)
        held_out = rows.filter(F.col("fold") == f)
        out = []
        for c, model in zip(penalties, fitted):
            preds = model.decision(held_out, [KEY, LABEL]).withColumn(
                "prediction", F.when(F.col("score") > 0, 1).otherwise(0))
            counts = confusion_counts(preds, LABEL, "prediction").first().asDict()
            out.append({"kernel": kernel, "C": c, "gamma": gamma, "fold": f,
                        **{n: int(counts[n] or 0) for n in ("tp", "fp", "fn", "tn")}})
        return out

    tasks = [lambda k=k, g=g, cs=cs, f=f: fit(k, g, cs, f) for (k, g), cs in maps.items() for f in range(SVM_SEARCH_FOLDS)]
    return [row for part in run_concurrently(tasks) for row in part]


def mean_f1(counts: list[dict], setting: tuple[str, float, str]) -> float:
    """Unweighted mean over folds of a setting's class-1 F1 (0 where undefined)."""
    f1s = []
    for row in counts:
        if (row["kernel"], row["C"], row["gamma"]) == setting:
            den = 2 * row["tp"] + row["fp"] + row["fn"]
            f1s.append(2 * row["tp"] / den if den else 0.0)
    return sum(f1s) / len(f1s)


def by_mean_f1(counts: list[dict], settings: list[tuple[str, float, str]]) -> list[tuple[int, float]]:
    """(index of the setting, mean F1), best first; ties go to the earlier setting."""
    means = [mean_f1(counts, s) for s in settings]
    return sorted(enumerate(means), key=lambda e: (-round(e[1], 12), e[0]))


SVM_SETTINGS = [("rbf", c, g) for c in SVM_C_VALUES for g in SVM_GAMMAS]


def _svm_counts(study: Study) -> list[dict]:
    """Fold counts of the six RBF settings over all modelling rows, fitted once per session."""
    return _remember(study, "svm_fold_counts", lambda: svm_fold_counts(
        materialize(study.with_folds(SVM_SEARCH_FOLDS)), study.features(), SVM_SETTINGS))


def svm_best(study: Study) -> tuple[float, str]:
    _, c, gamma = SVM_SETTINGS[by_mean_f1(_svm_counts(study), SVM_SETTINGS)[0][0]]
    return c, gamma


def svm_gamma_values(spark: SparkSession, folder: str) -> DataFrame:
    """d, pooled variance and the 'scale' and 'auto' widths on the training rows."""
    study = Study(spark, folder)
    train, _, feats = _rows(study)
    v = svm.gamma_values(train, feats)
    return spark.createDataFrame([(v["d"], v["pooled_variance"], v["gamma_scale"], v["gamma_auto"])],
                                 "d int, pooled_variance double, gamma_scale double, gamma_auto double")


def svm_probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Platt sigmoid fitted to the score LowIncomeTracts against the label, all modelling rows."""
    rows = Study(spark, folder).modelling_rows()
    fit = svm.fit_sigmoid(rows.select(F.col("LowIncomeTracts").alias("score"), F.col(LABEL).alias("label")))
    return spark.createDataFrame([(fit["a"], fit["b"], fit["n_pos"], fit["n_neg"], fit["log_loss"])],
                                 "a double, b double, n_pos bigint, n_neg bigint, log_loss double")


def svm_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline RBF SVM (C 1, gamma 'scale') on the test rows, with calibrated probabilities."""
    return fitted_svm_predictions(Study(spark, folder), SVM_BASELINE_C, SVM_BASELINE_GAMMA)


def svm_baseline_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy, precision, recall and AUC of the baseline SVM."""
    return holdout_scores(svm_baseline_predictions(spark, folder), LABEL, "prediction", "probability")


def svm_random_search(spark: SparkSession, folder: str) -> DataFrame:
    """All six SVM settings scored by three-fold F1 over all modelling rows."""
    found = by_mean_f1(_svm_counts(Study(spark, folder)), SVM_SETTINGS)
    rows = [(*SVM_SETTINGS[i][1:], f1, rank) for rank, (i, f1) in enumerate(found, start=1)]
    return spark.createDataFrame(rows, "C double, gamma string, mean_f1 double, rank int")


def svm_search_fold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each of the search's settings on each of its three folds."""
    rows = [tuple(r[n] for n in ("C", "gamma", "fold", "tp", "fp", "fn", "tn"))
            for r in _svm_counts(Study(spark, folder))]
    return spark.createDataFrame(rows, "C double, gamma string, fold int, tp bigint, fp bigint, fn bigint, tn bigint")


def fitted_svm_predictions(study: Study, c: float, gamma: str) -> DataFrame:
    """Test-row predictions of one setting, fitted once per session (baseline and tuned may coincide)."""
    return _remember(study, f"svm_predictions:{c!r}:{gamma}", lambda: materialize(svm_predictions(study, c, gamma)))


def _svm_tuned(study: Study) -> DataFrame:
    c, gamma = svm_best(study)
    return fitted_svm_predictions(study, c, gamma)


def svm_tuned_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The search's best setting refitted on training rows, scored on the holdout."""
    study = Study(spark, folder)
    c, gamma = svm_best(study)
    scores = holdout_scores(_svm_tuned(study), LABEL, "prediction", "probability")
    return scores.select(F.lit(c).alias("C"), F.lit(gamma).alias("gamma"), "accuracy", "precision", "recall", "auc")


def svm_kernel_approximation(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline SVM through a Nyström map of at most 256 landmarks, for large tables."""
    study = Study(spark, folder)
    train, test, feats = _rows(study)
    model = svm.fit_svm(train, KEY, feats, LABEL, SVM_BASELINE_C, SVM_BASELINE_GAMMA, APPROXIMATE_LANDMARKS)
    scored = model.decision(test, [AREA_KEY, ROW_ID, LABEL])
    return scored.select(AREA_KEY, ROW_ID, LABEL, "score",
                         F.when(F.col("score") > 0, 1).otherwise(0).cast("int").alias("prediction"))


# ---------------------------------------------------------------- forest

def _forest(study: Study):
    train, _, feats = _rows(study)
    return _remember(study, "forest", lambda: forest.fit_forest(train, KEY, feats, LABEL, FOREST_TREES, FOREST_SEED))


def random_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree forest fitted on training rows: test-row probabilities and predictions."""
    study = Study(spark, folder)
    _, test, feats = _rows(study)
    return forest.forest_probabilities(_forest(study), test, feats, [AREA_KEY, ROW_ID, LABEL])


def random_forest_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy, precision, recall and AUC of the forest."""
    return holdout_scores(random_forest_predictions(spark, folder), LABEL, "prediction", "probability")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of every feature of the forest."""
    study = Study(spark, folder)
    return forest.importances(spark, _forest(study), study.features())


def top5_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The five most important forest features."""
    return ranked(feature_importances(spark, folder), "importance", "feature", TOP_PRINTED).select(
        "rank", "feature", "importance")


def forest_importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important forest features; all importances are written."""
    all_importances = feature_importances(spark, folder)
    write_table(all_importances, output_dir(spark, f"forest_importances-{jobs._folder_tag(folder)}"))
    return ranked(all_importances, "importance", "feature", TOP_IMPORTANCES).select("rank", "feature", "importance")


# ---------------------------------------------------------------- comparison

def side_by_side(predictions: dict[str, DataFrame]) -> DataFrame:
    """model, Obese, probability and prediction of every test row.

    They are kept, since scores and curves go through them several times.
    """
    parts = [found.select(F.lit(model).alias("model"), LABEL, "probability", "prediction") for model, found in predictions.items()]
    return materialize(reduce(DataFrame.unionByName, parts))


def holdout_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """model, Obese, probability and prediction of every test row, from each of the five models compared."""
    study = Study(spark, folder)
    feats = study.features()
    k, weights = knn_study.chosen(jobs.knn_grid_scores(spark, folder), "f1")
    near = knn_study.shared_neighbours(study, feats, knn_study.BASELINE_K, k)
    return side_by_side({
        "knn_baseline": knn_study.holdout_predictions(study, feats, knn_study.BASELINE_K, "uniform", neighbours=near),
        "knn_tuned": knn_study.holdout_predictions(study, feats, k, weights, neighbours=near),
        "svm_baseline": svm_baseline_predictions(spark, folder),
        "svm_tuned": _svm_tuned(study),
        "random_forest": random_forest_predictions(spark, folder),
    })


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of baseline and tuned KNN, baseline and tuned SVM, and the forest."""
    return holdout_scores(holdout_probabilities(spark, folder), LABEL, "prediction", "probability", ["model"])


def roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The ROC curve of each compared model on the test rows: one point per distinct probability."""
    return roc_points(holdout_probabilities(spark, folder), LABEL, "probability", ["model"])


def run_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study in one run; returns and writes the model comparison.

    Writes the roll-up export, the modelling table, the correlation matrix
    and top correlations, the model comparison and all forest importances.
    """
    jobs.export_area_rollup(spark, folder)
    jobs.prepare_modelling_table(spark, folder)
    top = jobs.target_correlation_report(spark, folder)
    write_table(top, output_dir(spark, f"top_correlations-{jobs._folder_tag(folder)}"))
    forest_importance_report(spark, folder)
    comparison = compare_models(spark, folder)
    return write_table(comparison, output_dir(spark, f"model_comparison-{jobs._folder_tag(folder)}"))

