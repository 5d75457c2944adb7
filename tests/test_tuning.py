"""Setting searches, unlabelled areas, approximate neighbours and the log of delivered files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmodel.plans import jobs, models, tuning


def test_fold_counts_explain_the_search(spark, sf0001):
    counts = models.svm_search_fold_counts(spark, sf0001).toPandas()
    assert len(counts) == 18
    # Every setting is tested on the same rows.
    positives = counts.assign(p=counts.tp + counts.fn, n=counts.fp + counts.tn).groupby("fold")[["p", "n"]].nunique()
    assert (positives == 1).all().all()
    den = 2 * counts.tp + counts.fp + counts.fn
    counts["f1"] = (2 * counts.tp / den.where(den > 0, 1)).astype(float)
    means = counts.groupby(["C", "gamma"]).f1.mean()
    for row in models.svm_random_search(spark, sf0001).collect():
        assert row["mean_f1"] == pytest.approx(means[(row["C"], row["gamma"])])


def test_draw_is_seeded_and_without_repeats():
    assert len(tuning.KERNEL_SETTINGS) == 15
    drawn = tuning.drawn_settings(6, 42)
    assert drawn == tuning.drawn_settings(15, 42)[:6] and drawn != tuning.drawn_settings(6, 43)
    assert set(tuning.drawn_settings(99, 42)) == set(tuning.KERNEL_SETTINGS)


def test_approximate_neighbours_are_never_nearer_than_exact_ones(spark, sf0001):
    exact = jobs.nearest_training_areas(spark, sf0001).select("NAME", "OBJECTID", "rank", F.col("distance").alias("d"))
    both = jobs.approx_knn_neighbours(spark, sf0001).join(exact, ["NAME", "OBJECTID", "rank"]).collect()
    assert len(both) == exact.count()
    assert all(r["d"] * (1 - 1e-9) <= r["distance"] <= 1.05 * r["d"] + 1e-6 for r in both)


def test_unlabelled_areas_are_those_without_a_rate(spark, sf0001):
    predicted = {r["NAME"] for r in tuning.predict_unlabelled_areas(spark, sf0001).collect()}
    tracts, survey, health = (spark.read.parquet(f"{sf0001}/{t}.parquet")
                              for t in ("food_access_tracts", "area_survey", "health_outcomes"))
    joined = {r[0] for r in tracts.select("State").distinct().collect()} & {r[0] for r in survey.select("NAME").collect()}
    known = {r[0] for r in health.filter("Obesity IS NOT NULL AND NOT isnan(Obesity)").select("NAME").collect()}
    assert predicted == joined - known
