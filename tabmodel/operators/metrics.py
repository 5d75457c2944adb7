"""Binary classification metrics over a predictions table, by optional groups.

The positive class is 1.  A zero denominator gives 0 for precision, recall
and F1; ROC AUC is null when only one class is present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.ranking import quantile_buckets, totals_before, unit_interval_bucket


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn per group."""
    y, p = F.col(label), F.col(prediction)
    return preds.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
    )


def rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """accuracy, precision, recall and F1 (class 1) from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *by,
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(preds: DataFrame, label: str = "label", score: str = "probability",
            by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group; tied scores count half.

    AUC is the sum over distinct scores of positives there times (negatives
    below + half the negatives there), over P x N.  Negatives below each
    score come from bucket offsets and a running sum inside each bucket,
    so no task holds a whole group.  Buckets follow the scores' quantiles, so
    scores of any range, however crowded, spread over many tasks.
    """
    by = list(by)
    y = F.col(label)
    per_score = preds.groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    placed = quantile_buckets(per_score, "_score", "_place")
    below = totals_before(placed, "_neg", "_score", by=by, bucket=F.col("_place"), name="_below")
    return below.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_area"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    ).select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                         F.col("_area") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))


def roc_points(preds: DataFrame, label: str = "label", score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """The ROC curve per group: one row per distinct score, taken as the ``threshold``.

    ``tp`` and ``fp`` count rows of class 1 and 0 that score at least the
    threshold; ``tpr`` and ``fpr`` are their shares of each class, null for a
    class without rows.
    """
    by = list(by)
    y = F.col(label)
    points = preds.groupBy(*by, F.col(score).alias("threshold")).agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    totals = points.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    points = quantile_buckets(points, "threshold", "_place")
    for value in ("_pos", "_neg"):
        points = totals_before(points, value, "threshold", by=by, bucket=F.col("_place"), name=f"{value}_below")
    tp, fp = F.col("_p") - F.col("_pos_below"), F.col("_n") - F.col("_neg_below")
    return points.join(F.broadcast(totals), by).select(
        *by, "threshold", tp.alias("tp"), fp.alias("fp"), _ratio_or_null(tp, F.col("_p")).alias("tpr"), _ratio_or_null(fp, F.col("_n")).alias("fpr"))


def _ratio_or_null(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def binned_roc_auc(preds: DataFrame, label: str = "label", score: str = "probability",
                   by: Sequence[str] = (), bins: int = 1 << 20) -> DataFrame:
    """ROC AUC per group from a fixed histogram of scores in [0, 1].

    One aggregation builds at most ``bins`` counts per group, whatever the
    row count; scores sharing a bin count as tied.  Returns auc, n_pos and
    n_neg (exact).  The error is at most half the share of positive-negative
    pairs whose distinct scores share a bin.
    """
    by = list(by)
    y = F.col(label)
    hist = preds.groupBy(*by, unit_interval_bucket(F.col(score), bins).alias("_bin")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    # Each group holds at most `bins` rows here, so an ordinary window is bounded.
    below = totals_before(hist, "_neg", "_bin", by=by, bucket=F.floor(F.col("_bin") / 1024), name="_below")
    return below.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_area"),
        F.sum("_pos").cast("bigint").alias("n_pos"), F.sum("_neg").cast("bigint").alias("n_neg"),
    ).select(*by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                         F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
             "n_pos", "n_neg")


def holdout_scores(preds: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """accuracy, precision, recall and auc per group, as one table."""
    keyed = preds.withColumn("_all", F.lit(0))
    keys = [*by, "_all"]
    counts = confusion_counts(keyed, label, prediction, keys)
    r = rates(counts, keys).drop("f1")
    auc = roc_auc(keyed, label, score, keys)
    return r.join(auc, keys, "left").drop("_all")
