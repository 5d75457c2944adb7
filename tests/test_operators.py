"""Edge cases of the operators on small rows built here, odd rows included."""

from __future__ import annotations

import math
import time
import tracemalloc
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabmodel.functions import ranking
from tabmodel.operators import access, clean, knn, metrics, profile, relational, split, validate
from tabmodel.plans import jobs
from tabmodel.session import run_concurrently, ship_package


def test_label_bound_is_inclusive_and_missing_gives_zero(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 29.9), (3, 30.0), (4, None)], "id int, r double")
    got = {r["id"]: r["y"] for r in clean.threshold_label(df, "r", 30, "y").collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0}


def test_join_suffixes_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    plain = relational.merge_tables([df, df], "k")
    assert plain.columns == ["k", "v_x", "v_y"]
    assert plain.count() == 1
    assert relational.merge_tables([df, df], "k", null_safe=True).count() == 2


def test_rollup_skips_missing_and_null_keys(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), (None, 3.0), ("c", float("nan"))], "k string, v double")
    got = {r["k"]: (r["s"], r["m"]) for r in
           relational.group_aggregate(df.withColumn("s", F.col("v")).withColumn("m", F.col("v")), "k",
                                      ["s"], ["m"]).collect()}
    assert got == {"a": (2.0, 2.0), "b": (1.0, 1.0), "c": (0.0, None)}


def test_split_size_is_ceiling(spark):
    df = spark.range(51).select(F.col("id").cast("string").alias("k"))
    out = split.holdout_split(df, F.col("k"), 0.2, 42)
    assert out.filter("is_test").count() == 11


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("k"))
    a = {r["k"] for r in split.holdout_split(df.repartition(1), F.col("k")).filter("is_test").collect()}
    b = {r["k"] for r in split.holdout_split(df.repartition(7), F.col("k")).filter("is_test").collect()}
    assert a == b and len(a) == 100


def test_stratified_folds_fill_in_order(spark):
    labels = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]
    df = spark.createDataFrame([(f"k{i:02d}", y) for i, y in enumerate(labels)], "k string, y int")
    out = split.stratified_folds(df, F.col("k"), "y", 3).orderBy("k").collect()
    assert [r["fold"] for r in out] == [0, 0, 1, 2, 0, 0, 1, 1, 1, 2, 2]


def test_fold_sizes_rule():
    assert split.fold_sizes(0, 4, 3) == [2, 1, 1]
    assert split.fold_sizes(4, 7, 3) == [2, 3, 2]


def test_metrics_and_auc(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 1]
    scores = [.9, .6, .4, .6, .4, .2, .5, .8]
    df = spark.createDataFrame([(y, s, int(s > .5)) for y, s in zip(labels, scores)],
                               "label int, probability double, prediction int")
    cm = metrics.confusion_counts(df).first()
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (3, 1, 1, 3)
    r = metrics.rates(metrics.confusion_counts(df)).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (0.75, 0.75, 0.75, 0.75)
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.8125)
    b = metrics.binned_roc_auc(df).first()
    assert b["auc"] == pytest.approx(0.8125) and (b["n_pos"], b["n_neg"]) == (4, 4)


def test_zero_denominators_and_single_class(spark):
    df = spark.createDataFrame([(1, 0.2, 0), (1, 0.3, 0)], "label int, probability double, prediction int")
    r = metrics.rates(metrics.confusion_counts(df)).first()
    assert r.precision == 0.0 and r.f1 == 0.0
    assert metrics.roc_auc(df).first()["auc"] is None


KNN_TRAIN = [("0", 0.0, 0), ("1", 1.0, 1), ("2", 3.0, 1), ("3", 4.0, 0), ("4", 10.0, 0)]


@pytest.mark.parametrize("x,k,keys,uniform,distance", [
    (0.25, 3, ["0", "1", "2"], 0.666667, 0.297872),
    (1.0, 3, ["1", "0", "2"], 0.666667, 1.0),
    (0.5, 2, ["0", "1"], 0.5, 0.5),
    (2.0, 3, ["1", "2", "0"], 0.666667, 0.8),
])
def test_knn_votes(spark, x, k, keys, uniform, distance):
    train = spark.createDataFrame(KNN_TRAIN, "key string, x double, label int")
    query = spark.createDataFrame([("q", x)], "key string, x double")
    nb = knn.nearest_neighbours(query, train, "key", ["x"], "label", k)
    assert [r["neighbour_key"] for r in nb.orderBy("rank").collect()] == keys
    u = knn.vote(nb, k, "uniform").first()
    d = knn.vote(nb, k, "distance").first()
    assert u["probability"] == pytest.approx(uniform, abs=1e-6)
    assert d["probability"] == pytest.approx(distance, abs=1e-6)
    assert u["prediction"] == int(u["probability"] > 0.5)


def test_knn_blocks_agree_with_brute_force(spark):
    rng = np.random.default_rng(7)
    xs = rng.integers(0, 5, size=(300, 3)).astype(float)  # small integers: many exact ties
    rows = [(f"r{i:03d}", *map(float, xs[i]), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, a double, b double, c double, label int")
    query, train = df.filter("key < 'r100'"), df.filter("key >= 'r100'")
    got = knn.nearest_neighbours(query, train, "key", ["a", "b", "c"], "label", 4, cell_rows=16)
    tk = [r[0] for r in rows[100:]]
    for qi in (0, 17, 99):
        d = np.sqrt(((xs[100:] - xs[qi]) ** 2).sum(axis=1))
        expect = [tk[j] for j in sorted(range(200), key=lambda j: (d[j], tk[j]))[:4]]
        mine = [r["neighbour_key"] for r in got.filter(F.col("query_key") == rows[qi][0]).orderBy("rank").collect()]
        assert mine == expect


def test_knn_folds_never_meet_own_fold(spark):
    rows = [(f"r{i:02d}", float(i), i % 2, i % 3) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, x double, label int, fold int")
    nb = knn.nearest_neighbours(df, df, "key", ["x"], "label", 3, group="fold")
    joined = nb.join(df.select(F.col("key").alias("query_key"), F.col("fold").alias("qf")), "query_key").join(
        df.select(F.col("key").alias("neighbour_key"), F.col("fold").alias("tf")), "neighbour_key")
    assert joined.filter("qf = tf").count() == 0
    assert nb.count() == 90


def test_knn_with_copies_groups_and_split_cells_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "MAX_BLOCK_ROWS", 40)
    monkeypatch.setattr(knn, "MAX_VISITORS", 50)
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(rng.integers(0, 9, (250, 1)), 0.05, (250, 2)), np.full((150, 2), 2.5)]) * [1.0, 1000.0]
    rows = [(f"r{i:03d}", *map(float, x), i % 2, i % 3) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "key string, a double, b double, label int, fold int")
    got = knn.nearest_neighbours(df, df, "key", ["a", "b"], "label", 5, group="fold", cell_rows=10).collect()
    mine = {(r.query_key, r["rank"]): (r.neighbour_key, r.distance) for r in got}
    assert len(got) == len(mine) == 5 * len(rows)
    for i in range(len(rows)):
        d = np.sqrt((xs[:, 0] - xs[i, 0]) ** 2 + (xs[:, 1] - xs[i, 1]) ** 2)
        near = sorted((j for j in range(len(rows)) if j % 3 != i % 3), key=lambda j: (d[j], j))[:5]
        assert [mine[rows[i][0], r] for r in range(1, 6)] == [(rows[j][0], d[j]) for j in near]


def test_knn_compares_far_fewer_pairs_than_the_square(spark):
    pairs = []
    for n in (2_000, 32_000):
        x = np.random.default_rng(1).normal(size=(n, 2))
        train = spark.createDataFrame(pd.DataFrame({"_tk": np.arange(n).astype(str), "_tg": 0, "_f0": x[:, 0], "_f1": x[:, 1]}))
        cells = knn._cells(train, ["_f0", "_f1"], n, 5, 32)
        visited = cells.visited(x[:500], None, 5)
        pairs.append(n * (visited @ cells.rows.sum(axis=1)).mean())
    assert pairs[1] < 16 ** 2 / 3 * pairs[0] and pairs[1] < 0.12 * 32_000 ** 2


def test_knn_rejects_nulls_and_large_k(spark):
    train = spark.createDataFrame(KNN_TRAIN, "key string, x double, label int")
    with pytest.raises(ValueError):
        knn.nearest_neighbours(train, train, "key", ["x"], "label", 6)
    bad = spark.createDataFrame([("q", None)], "key string, x double")
    with pytest.raises(Exception):
        knn.nearest_neighbours(bad, train, "key", ["x"], "label", 2).collect()


def test_crowded_scores_spread_over_many_buckets(spark):
    """Scores within 0.001 of each other, far outside 0 to 1, with ties, in groups of very different size."""
    rng = np.random.default_rng(3)
    rows = [("large", 7 + int(x) * 1e-7, int(y)) for x, y in zip(rng.integers(0, 10_000, 8_000), rng.integers(0, 2, 8_000))]
    rows += [("small", 7 + int(x) * 1e-7, int(x > 5)) for x in rng.integers(0, 10, 30)]
    df = spark.createDataFrame(rows, "model string, probability double, label int")
    sizes = [r["count"] for r in ranking.quantile_buckets(df, "probability").groupBy("quantile_bucket").count().collect()]
    assert len(sizes) > 900 and max(sizes) < 60
    for r in metrics.roc_auc(df, by=["model"]).collect():
        scores = {y: np.array([s for m, s, t in rows if m == r.model and t == y]) for y in (0, 1)}
        above = np.sign(scores[1][:, None] - scores[0][None, :])
        assert r.auc == pytest.approx((above.mean() + 1) / 2, abs=1e-12)


def test_roc_points_hold_the_area(spark):
    rng = np.random.default_rng(4)
    rows = [(g, int(y), float(p)) for g in "ab" for y, p in zip(rng.integers(0, 2, 400), rng.integers(0, 30, 400) / 30, strict=True)] + [("c", 1, 0.5)]
    df = spark.createDataFrame(rows, "model string, label int, probability double")
    auc = {r.model: r.auc for r in metrics.roc_auc(df, by=["model"]).collect()}
    points = metrics.roc_points(df, by=["model"]).collect()
    for model in "abc":
        curve = sorted((r for r in points if r.model == model), key=lambda r: -r.threshold)
        mine = [(y, p) for g, y, p in rows if g == model]
        assert [(r.tp, r.fp) for r in curve] == [tuple(sum(y == c and p >= r.threshold for y, p in mine) for c in (1, 0)) for r in curve]
        assert len(curve) == len({p for _, p in mine})
        if auc[model] is None:
            assert curve[0].fpr is None and curve[0].tpr == 1
        else:
            x, y = ([0, *(getattr(r, c) for r in curve)] for c in ("fpr", "tpr"))
            assert np.trapezoid(y, x) == pytest.approx(auc[model])


def test_concurrent_fits_ship_the_package_once():
    added = []

    def add(archive):
        time.sleep(0.05)
        added.append(archive)

    fake = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made up for this test", addPyFile=add))
    run_concurrently([lambda: ship_package(fake)] * 6)
    assert len(added) == 1


def test_tasks_that_rank_neighbours_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(knn, "MAX_VISITORS", 100)
    monkeypatch.setattr(knn, "CANDIDATE_ROWS", 20)
    df = spark.createDataFrame([(f"k{i:03d}", float(i), i % 2) for i in range(400)], "key string, x double, label int")
    found = knn.nearest_neighbours(df, df, "key", ["x"], "label", 2)
    assert found.rdd.getNumPartitions() >= 400 * 2 // 20
    assert {(r["query_key"], r["neighbour_key"]) for r in found.filter("rank = 1").collect()} == {(f"k{i:03d}",) * 2 for i in range(400)}


def test_neighbour_search_spreads_a_large_table_over_all_cores(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("key")).coalesce(1)
    assert knn._spread(df, "key", 20_000).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert knn._spread(df, "key", 100).rdd.getNumPartitions() == 1


def test_pruning_and_markers(spark):
    df = spark.createDataFrame([("g1", "A", "1", "(X)", "5", "N", None), ("g2", "B", "2", "3", "NA", "7", None)],
                               "id string, NAME string, a string, b string, c string, d string, e string")
    pruned = clean.drop_null_columns(df, text_tokens=("", "NA"))
    assert pruned.columns == ["id", "NAME", "a", "b", "d"]
    assert clean.drop_marker_columns(pruned).columns == ["id", "NAME", "a", "d"]
    assert profile.infer_text_types(clean.drop_marker_columns(pruned)) == {
        "id": "string", "NAME": "string", "a": "bigint", "d": "string"}


def test_marker_must_match_whole_cell(spark):
    df = spark.createDataFrame([(" (X)", "(X) ", "x")], "a string, b string, c string")
    assert clean.drop_marker_columns(df).columns == ["a", "b", "c"]


def test_drop_named_fails_on_unknown(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="zzz"):
        clean.drop_named_columns(df, ["zzz"])


def test_drop_rows_at_any_depth_sorts_only_their_ranges(spark, monkeypatch):
    monkeypatch.setattr(clean, "NEAR_START", 0)
    monkeypatch.setattr(clean, "range_buckets", lambda df, order: ranking.range_buckets(df, order, rows_per_bucket=40))
    keys = sorted((i * 7 % 101 for i in range(400)))
    df = spark.createDataFrame([(k if k else None, "x") for k in keys], "k int, v string").repartition(3)
    for positions in ([200], [0, 3, 399, 400, 57], [1000]):
        left = sorted(r.k or 0 for r in clean.drop_rows_by_position(df, positions, ["k"]).collect())
        assert left == [k for i, k in enumerate(keys) if i not in positions]


def test_drop_rows_by_position_keeps_one_of_two_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    out = clean.drop_rows_by_position(df, [1], ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 2)]
    assert clean.drop_rows_by_position(df, [9], ["k"]).count() == 3


def test_type_inference_rejects_blanks_and_keeps_exponents(spark):
    df = spark.createDataFrame([(" 1", "1e3", "-5", "N/A"), ("2", "2.5", "+7", None)],
                               "a string, b string, c string, d string")
    assert profile.infer_text_types(df) == {"a": "string", "b": "double", "c": "bigint", "d": "string"}


def test_validation_reasons_per_rule(spark):
    rows = [(1, " X", -9999, 5), (2, "Y", 3, 4), (3, "Z ", 1, 1), (3, "Z ", 1, 1)]
    df = spark.createDataFrame(rows, "CensusTract long, State string, Pop2010 long, OHU2010 long").withColumn(
        "released_at", F.current_timestamp()).withColumn("source_file", F.lit("f")).withColumn("sheet_row", F.lit(2))
    valid, bad = validate.split_valid(df)
    assert valid.count() == 1
    assert sorted((r["CensusTract"], r["reason"]) for r in bad.collect()) == [
        (1, "suppressed_count"), (1, "untrimmed_name"), (3, "untrimmed_name"), (3, "untrimmed_name")]


def test_latest_revision_wins(spark):
    rows = [(1, 1, "old"), (1, 2, "new"), (2, 5, "only"), (2, 5, "only")]
    df = spark.createDataFrame(rows, "CensusTract long, released_at long, v string")
    got = {r["CensusTract"]: r["v"] for r in relational.latest_revision(df, "CensusTract", "released_at").collect()}
    assert got == {1: "new", 2: "only"}


def test_rollup_leaves_out_incomplete_columns_and_rows_without_area(spark):
    from tabmodel.plans.prepare import rollup_tracts

    rows = [("A", 1, 0), ("A", 2, None), ("B", 3, 1), (None, 4, 1)]
    rolled = rollup_tracts(spark.createDataFrame(rows, "State string, Pop2010 long, Urban long"))
    assert rolled.columns == ["State", "Pop2010"]
    assert sorted(map(tuple, rolled.collect())) == [("A", 3), ("B", 3)]


def test_neighbour_search_holds_few_distances_at_once():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 2))
    q = pd.DataFrame({"_qk": [f"q{i}" for i in range(4000)], "_f0": x[:, 0], "_f1": x[:, 1]})
    t = pd.DataFrame({"_tk": [f"t{i:04d}" for i in range(2000)], "_tl": 0, "_f0": x[:2000, 0], "_f1": x[:2000, 1]})
    tracemalloc.start()
    found = knn._local_best(3, 2, False)(q, t)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3 * len(q)
    assert peak < 8 * 2000 * 2000


def test_residents_are_counted_from_the_columns_they_need(spark, tmp_path):
    columns = "CensusTract long, released_at timestamp, source_file string, PovertyRate double, State string, County string, Pop2010 long, " + ", ".join(
        f"{flag} long" for flag in access.ACCESS_FLAGS)
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [(1, early, "a", 1.0, "S", "C", 10, 1, 0, 0, 0), (1, late, "b", 1.0, "S", "C", 30, 1, 0, 0, 0), (2, early, "c", 1.0, "S", "C", 5, 0, 0, 0, 0)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/food_access_tracts.parquet")
    found = jobs.residents_without_food_access(spark, str(tmp_path))
    assert {(r["level"], r["n_tracts"], r["residents"], r["residents_1_and_10"]) for r in found.collect()} == {
        (level, 2, 35, 30) for level in ("county", "area", "all")}
    merged = spark.read.parquet(*found.inputFiles())
    assert "PovertyRate" not in merged.columns
