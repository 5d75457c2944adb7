"""Nearest-neighbour stages of the study: baseline, grid search, reports.

The whole 40-candidate grid (n_neighbors 1..20, uniform or distance votes)
over 5 folds is scored from a single out-of-fold search for the 20 nearest
neighbours of every row: the votes of k neighbours are running totals up to
rank k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmodel.operators.approx_knn import approximate_neighbours
from tabmodel.operators.knn import grid_votes, nearest_neighbours, vote
from tabmodel.operators.metrics import confusion_counts, holdout_scores, rates, roc_auc
from tabmodel.plans.prepare import AREA_KEY, LABEL, ROW_ID
from tabmodel.plans.study import KEY, Study
from tabmodel.session import scratch_dir, write_table

BASELINE_K = 5
GRID_MAX_K = 20
WEIGHTINGS = ("uniform", "distance")
CV_FOLDS = 5
CANDIDATE = ["n_neighbors", "weights"]


def holdout_neighbours(study: Study, features: Sequence[str], k: int = BASELINE_K,
                       epsilon: float | None = None) -> DataFrame:
    """query_key, rank, neighbour_key, neighbour_label, distance for test rows.

    With ``epsilon``, the pruned approximate search replaces the exact one.
    """
    rows = study.with_split()
    test, train = rows.filter("is_test"), rows.filter(~F.col("is_test"))
    if epsilon is not None:
        return approximate_neighbours(test, train, KEY, features, LABEL, k, epsilon)
    return nearest_neighbours(test, train, KEY, features, LABEL, k)


def holdout_predictions(study: Study, features: Sequence[str], k: int = BASELINE_K,
                        weights: str = "uniform", epsilon: float | None = None,
                        neighbours: DataFrame | None = None) -> DataFrame:
    """NAME, OBJECTID, Obese, probability, prediction for every test row.

    ``neighbours`` is a search for at least k neighbours that was done before.
    """
    votes = vote(neighbours or holdout_neighbours(study, features, k, epsilon), k, weights)
    test = study.split().filter("is_test").select(KEY, AREA_KEY, ROW_ID, LABEL)
    return (test.join(votes, test[KEY] == votes["query_key"])
            .select(AREA_KEY, ROW_ID, LABEL, "probability", "prediction"))


def shared_neighbours(study: Study, features: Sequence[str], *ks: int) -> DataFrame:
    """One written search that serves votes of every number of neighbours in ``ks``."""
    return write_table(holdout_neighbours(study, features, max(ks)), scratch_dir(study.spark, "neighbours"))


def neighbour_evidence(study: Study, features: Sequence[str], k: int = BASELINE_K,
                       epsilon: float | None = None) -> DataFrame:
    """Each test row's k nearest training rows with their distances."""
    nb = holdout_neighbours(study, features, k, epsilon)
    split = study.split().select(KEY, AREA_KEY, ROW_ID)
    test = split.select(F.col(KEY).alias("query_key"), AREA_KEY, ROW_ID)
    train = split.select(F.col(KEY).alias("neighbour_key"), F.col(AREA_KEY).alias("neighbour_name"),
                         F.col(ROW_ID).alias("neighbour_objectid"))
    return (nb.join(test, "query_key").join(train, "neighbour_key")
            .select(AREA_KEY, ROW_ID, "rank", "neighbour_name", "neighbour_objectid",
                    "neighbour_label", "distance"))


def out_of_fold_predictions(study: Study, features: Sequence[str], folds: int = CV_FOLDS,
                            max_k: int = GRID_MAX_K) -> DataFrame:
    """Out-of-fold votes of every candidate for every modelling row."""
    rows = study.with_folds(folds)
    nb = nearest_neighbours(rows, rows, KEY, features, LABEL, max_k, group="fold")
    votes = grid_votes(nb, max_k, WEIGHTINGS)
    keys = study.folds(folds).select(F.col(KEY).alias("query_key"), AREA_KEY, ROW_ID, "fold", LABEL)
    return (votes.join(keys, "query_key")
            .select(AREA_KEY, ROW_ID, "fold", "n_neighbors", "weights", LABEL, "probability", "prediction"))


def fold_confusion(oof: DataFrame) -> DataFrame:
    return confusion_counts(oof, LABEL, "prediction", [*CANDIDATE, "fold"])


def fold_metrics(oof: DataFrame) -> DataFrame:
    by = [*CANDIDATE, "fold"]
    return rates(fold_confusion(oof), by)


def pooled_auc(oof: DataFrame) -> DataFrame:
    return roc_auc(oof, LABEL, "probability", CANDIDATE)


def _candidate_order():
    return [F.col("n_neighbors").asc(), F.when(F.col("weights") == "uniform", 0).otherwise(1).asc()]


def grid_scores(metrics: DataFrame) -> DataFrame:
    """Mean fold F1 and accuracy per candidate, ranked (1 is best).

    Means are rounded to 12 places before ranking; ties go to the smaller
    n_neighbors, then uniform before distance.  The grid has 40 rows, so the
    ranking windows are small.
    """
    means = metrics.groupBy(*CANDIDATE).agg(F.avg("f1").alias("mean_f1"), F.avg("accuracy").alias("mean_accuracy"))
    out = means
    for metric in ("f1", "accuracy"):
        order = Window.orderBy(F.round(F.col(f"mean_{metric}"), 12).desc(), *_candidate_order())
        out = out.withColumn(f"rank_{metric}", F.row_number().over(order).cast("int"))
    return out.select(F.col("n_neighbors").cast("int"), "weights", "mean_f1", "mean_accuracy",
                      "rank_f1", "rank_accuracy")


def best_candidate(scores: DataFrame, metric: str) -> DataFrame:
    """n_neighbors, weights, best_score of the candidate ranked first by ``metric``."""
    return (scores.filter(F.col(f"rank_{metric}") == 1)
            .select("n_neighbors", "weights", F.col(f"mean_{metric}").alias("best_score")))


def chosen(scores: DataFrame, metric: str) -> tuple[int, str]:
    """The winning candidate as plain values (one row of a 40-row table)."""
    row = best_candidate(scores, metric).first()
    return int(row["n_neighbors"]), str(row["weights"])


def holdout_report(study: Study, features: Sequence[str], k: int, weights: str, neighbours: DataFrame | None = None) -> DataFrame:
    """accuracy, precision, recall, auc of one candidate fitted on training rows."""
    return holdout_scores(holdout_predictions(study, features, k, weights, neighbours=neighbours), LABEL, "prediction", "probability")


def cross_validated_report(oof: DataFrame, k: int, weights: str) -> DataFrame:
    """Fold-mean accuracy, precision, recall and pooled AUC of one candidate."""
    mine = oof.filter((F.col("n_neighbors") == k) & (F.col("weights") == weights))
    means = fold_metrics(mine).groupBy(*CANDIDATE).agg(
        F.avg("accuracy").alias("accuracy"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"))
    return means.join(pooled_auc(mine), CANDIDATE)


def knn_report(study: Study) -> DataFrame:
    """Baseline holdout, tuned cross-validated and tuned holdout rows.

    Features are the numeric columns except the label, less any column with
    a missing value; the label's source column stays a feature.  The tuned
    candidate is chosen by mean fold accuracy.
    """
    feats = study.features(keep_label_source=True, drop_incomplete=True)
    cols = ["stage", "n_neighbors", "weights", "accuracy", "precision", "recall", "auc"]
    # Written once: the choice of candidate and the cross-validated row both read it.
    oof = study._cached("knn_report_out_of_fold", lambda: out_of_fold_predictions(study, feats))
    k, weights = chosen(grid_scores(fold_metrics(oof)), "accuracy")
    nb = shared_neighbours(study, feats, BASELINE_K, k)
    base = holdout_report(study, feats, BASELINE_K, "uniform", nb).select(
        F.lit("baseline_holdout").alias("stage"), F.lit(BASELINE_K).alias("n_neighbors"),
        F.lit("uniform").alias("weights"), "accuracy", "precision", "recall", "auc")
    cv = cross_validated_report(oof, k, weights).select(F.lit("tuned_cross_validated").alias("stage"), *cols[1:])
    tuned = holdout_report(study, feats, k, weights, nb).select(
        F.lit("tuned_holdout").alias("stage"), F.lit(k).alias("n_neighbors"), F.lit(weights).alias("weights"),
        "accuracy", "precision", "recall", "auc")
    return base.unionByName(cv.select(*cols)).unionByName(tuned).select(
        "stage", F.col("n_neighbors").cast("int"), "weights", "accuracy", "precision", "recall", "auc")
