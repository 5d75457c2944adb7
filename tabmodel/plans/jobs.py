"""Runnable jobs of the study, each a function of (spark, folder).

``folder`` holds the raw tables as parquet (see :mod:`tabmodel.sources.tables`).
Each job returns a DataFrame; jobs whose product is a written table also
write it under :func:`tabmodel.session.output_dir`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmodel.operators import access, approx_knn, area_names, clean, profile, relational, stats, validate
from tabmodel.plans import knn_study, prepare
from tabmodel.plans.study import KEY, Study
from tabmodel.plans.tracts import REVISION, TRACT_KEY, upsert_tracts
from tabmodel.session import output_dir, write_table
from tabmodel.sources import csv, deliveries, tables

TOP_CORRELATIONS = 10
TOP_CHART = 5
# Columns of the survey history in their usual order; later ones follow by name.
HISTORY_COLUMNS = ("GEO_ID", "NAME", "C01_006E", "C01_006M", "C02_012E", "C03_015E", "C04_020E", "C07_051E", "NOTE")


def _folder_tag(folder: str) -> str:
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return output_dir(spark, f"{name}-{_folder_tag(folder)}")


# ---------------------------------------------------------------- cleaning

def drop_descriptive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows without the descriptive label rows each survey file carries."""
    return clean.drop_descriptive_rows(tables.read_table(spark, folder, tables.SURVEY))


def drop_rows_by_position(spark: SparkSession, folder: str, positions=(1,)) -> DataFrame:
    """Survey without the rows at the given positions of the (GEO_ID, NAME) order."""
    survey = tables.read_table(spark, folder, tables.SURVEY)
    return clean.drop_rows_by_position(survey, positions, ["GEO_ID", "NAME"])


def drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Survey as stored, less every column holding a null."""
    return clean.drop_null_columns(tables.read_table(spark, folder, tables.SURVEY))


def drop_marker_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Survey as stored, less every column with a cell exactly '(X)'."""
    return clean.drop_marker_columns(tables.read_table(spark, folder, tables.SURVEY))


def drop_named_columns(spark: SparkSession, folder: str, names=("County",)) -> DataFrame:
    """Tract table less the named columns; an unknown name fails the job."""
    return clean.drop_named_columns(tables.read_table(spark, folder, tables.TRACTS), list(names))


def survey_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and inferred type of every survey column."""
    survey = clean.drop_descriptive_rows(tables.read_table(spark, folder, tables.SURVEY))
    return profile.type_profile(survey)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and marker counts of every column of the three raw tables."""
    tr, sv, he = tables.study_tables(spark, folder)
    return (profile.quality_profile(tr, tables.TRACTS)
            .unionByName(profile.quality_profile(sv, tables.SURVEY))
            .unionByName(profile.quality_profile(he, tables.HEALTH)))


def threshold_label(spark: SparkSession, folder: str) -> DataFrame:
    """Health rows with the 0/1 obesity label (rate >= 30)."""
    health = tables.read_table(spark, folder, tables.HEALTH)
    labelled = clean.threshold_label(health, prepare.LABEL_SOURCE, prepare.OBESITY_THRESHOLD, prepare.LABEL)
    return labelled.select("OBJECTID", "NAME", prepare.LABEL_SOURCE, prepare.LABEL)


def survey_feature_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving survey columns with their published labels and inferred types."""
    survey = clean.drop_descriptive_rows(tables.read_table(spark, folder, tables.SURVEY))
    kept, types = prepare.survey_plan(survey)
    cols = [c for c in kept if c not in ("GEO_ID", prepare.AREA_KEY)]
    kinds = spark.createDataFrame([(c, types[c]) for c in cols],
                                  "column_name string, inferred_type string")
    labels = tables.read_table(spark, folder, tables.SURVEY_COLUMNS).select("column_name", "label", "kind")
    return (kinds.join(labels, "column_name", "left")
            .select("column_name", "label", "kind", "inferred_type",
                    F.col("inferred_type").isin(profile.BIGINT, profile.DOUBLE).alias("is_feature")))


# ---------------------------------------------------------------- roll-ups

def export_area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area: summed counts and averaged flags; written as CSV with a header row."""
    rollup = clean.rename_columns(Study(spark, folder).rollup(), {prepare.AREA_KEY: prepare.TRACT_AREA})
    rollup.write.mode("overwrite").csv(_out(spark, folder, "area_rollup"), header=True, escape='"')
    return rollup


def rename_area_key(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up with its area column renamed to the shared key NAME."""
    return Study(spark, folder).rollup()


def upsert_tract_revisions(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Current tracts: the tract table merged in batches, latest revision per tract.

    The tract rows arrive in ``batches`` batches (by workbook), merged one
    after another into a fresh current-tracts table.
    """
    return _merged_tracts(spark, folder, "current_tracts", batches)


def _merged_tracts(spark: SparkSession, folder: str, name: str, batches: int = 3, columns: tuple[str, ...] = ()) -> DataFrame:
    """The current-tracts table ``name``, of all columns or of the tract key, the revision and ``columns``."""
    tracts = tables.read_table(spark, folder, tables.TRACTS)
    target = f"{_out(spark, folder, name)}/{spark.sparkContext.applicationId}"
    current = None
    part = F.pmod(F.xxhash64("source_file"), F.lit(batches))
    for b in range(batches):
        batch = tracts.filter(part == b)
        if columns:
            batch = batch.select(TRACT_KEY, REVISION, *columns)
        current = upsert_tracts(spark, target, batch)
    return current


def area_rollup_current_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """The area roll-up over each tract's latest revision only; written."""
    current = upsert_tract_revisions(spark, folder)
    rollup = prepare.rollup_tracts(current)
    return write_table(rollup, _out(spark, folder, "current_area_rollup"))


def validate_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined tract rows with the rule they fail; valid rows are written."""
    tracts = tables.read_table(spark, folder, tables.TRACTS)
    valid, quarantine = validate.split_valid(tracts)
    valid.write.mode("overwrite").parquet(_out(spark, folder, "clean_tracts"))
    return write_table(quarantine, _out(spark, folder, "quarantined_tracts"))


# ---------------------------------------------------------------- joining

def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up, survey and health joined on the area name, otherwise uncleaned."""
    return prepare.merge_sources(*tables.study_tables(spark, folder))


def unmatched_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Area names of one source that fail to match exactly in another."""
    tr, sv, he = tables.study_tables(spark, folder)
    return relational.name_mismatches({
        "tracts": tr.select("State"),
        "survey": clean.drop_descriptive_rows(sv).select("NAME"),
        "health": he.select("NAME"),
    })


def prepare_modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table: cleaned sources joined on the area name; written."""
    return Study(spark, folder).modelling_rows()


def prepare_modelling_table_late_label(spark: SparkSession, folder: str) -> DataFrame:
    """Variant modelling table: health unpruned, label added after the join; written."""
    return Study(spark, folder, variant="late_label").modelling_rows()


def select_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table's numeric columns, in order."""
    return clean.select_numeric(Study(spark, folder).modelling_rows())


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """NAME, numeric features (label and its source left out), label."""
    return prepare.feature_table(Study(spark, folder).modelling_rows())


def area_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """A common spelling for every area name of the three sources, and how many sources share it."""
    tracts, survey, health = tables.study_tables(spark, folder)
    return area_names.crosswalk({
        "tracts": tracts.select(F.col(prepare.TRACT_AREA).alias("name")),
        "survey": clean.drop_descriptive_rows(survey).select(F.col(prepare.AREA_KEY).alias("name")),
        "health": health.select(F.col(prepare.AREA_KEY).alias("name")),
    })


def source_file_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivered file can be loaded, and its rows and columns."""
    return deliveries.load_log(tables.read_table(spark, folder, tables.SOURCE_FILES))


def prepare_from_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table built from delivered files: tract workbooks, survey and health CSV exports."""
    tracts, survey, health = deliveries.read_deliveries(tables.read_table(spark, folder, tables.SOURCE_FILES))
    prepared = prepare.prepare_modelling_table(prepare.area_rollup(tracts), survey, health)
    return write_table(prepared, _out(spark, folder, "delivered_modelling_table"))


def survey_history(spark: SparkSession, folder: str) -> DataFrame:
    """The survey files of all years as one typed table; a column that a year's file lacks is null there."""
    releases = tables.read_table(spark, folder, tables.SURVEY_RELEASES)
    cells = clean.drop_descriptive_rows(csv.parse_csv_files(releases, "release_id"))
    typed = csv.type_text_table(cells).join(releases.select("release_id", "year"), "release_id")
    known = [c for c in HISTORY_COLUMNS if c in typed.columns]
    others = sorted(set(typed.columns) - {*known, "release_id", "year"})
    return write_table(typed.select("year", *[clean.qcol(c) for c in (*known, *others)]), _out(spark, folder, "survey_history"))


def residents_without_food_access(spark: SparkSession, folder: str) -> DataFrame:
    """How many people live in low-income tracts with low access to food, by county, by area and overall."""
    # Merging moves whole rows several times, so only the columns that are counted take part.
    return access.residents_by_level(_merged_tracts(spark, folder, "current_access", columns=access.COLUMNS))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Modelling rows per label value and each class's share."""
    rows = Study(spark, folder).modelling_rows()
    counts = rows.groupBy(prepare.LABEL).agg(F.count(F.lit(1)).alias("n"))
    # One row per label value (two), so the whole-table window is bounded.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(prepare.LABEL).cast("int"), F.col("n").cast("bigint"),
                         (F.col("n") / total).alias("share"))


# ---------------------------------------------------------------- exploring

def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns; written."""
    matrix = stats.correlation_matrix(Study(spark, folder).modelling_rows())
    return write_table(matrix, _out(spark, folder, "correlation_matrix"))


def target_correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten numeric columns most correlated with the label; the matrix is written."""
    correlation_matrix(spark, folder)
    return stats.top_correlations(Study(spark, folder).modelling_rows(), prepare.LABEL, TOP_CORRELATIONS)


def top5_correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five numeric columns most correlated with the label."""
    return stats.top_correlations(Study(spark, folder).modelling_rows(), prepare.LABEL, TOP_CHART)


# ---------------------------------------------------------------- splitting

def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 20 percent test set over modelling rows."""
    return Study(spark, folder).split().select("NAME", "OBJECTID", prepare.LABEL, "is_test")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Unshuffled stratified folds over modelling rows."""
    return Study(spark, folder).folds(k).select("NAME", "OBJECTID", prepare.LABEL, F.col("fold").cast("int"))


# ---------------------------------------------------------------- nearest neighbours

def _study_features(spark, folder):
    study = Study(spark, folder)
    return study, study.features()


def knn_uniform_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions by a plain vote of the five nearest training rows."""
    study, feats = _study_features(spark, folder)
    return knn_study.holdout_predictions(study, feats, knn_study.BASELINE_K, "uniform")


def knn_distance_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions by an inverse-distance vote of the five nearest training rows."""
    study, feats = _study_features(spark, folder)
    return knn_study.holdout_predictions(study, feats, knn_study.BASELINE_K, "distance")


def approx_knn_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions from a pruned neighbour search, each distance within 5% of exact."""
    study, feats = _study_features(spark, folder)
    return knn_study.holdout_predictions(study, feats, knn_study.BASELINE_K, "uniform",
                                         epsilon=approx_knn.DEFAULT_EPSILON)


def nearest_training_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row's five nearest training rows, with distances."""
    study, feats = _study_features(spark, folder)
    return knn_study.neighbour_evidence(study, feats, knn_study.BASELINE_K)


def approx_knn_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours that vote in ``approx_knn_holdout``, with their true distances."""
    study, feats = _study_features(spark, folder)
    return knn_study.neighbour_evidence(study, feats, knn_study.BASELINE_K, approx_knn.DEFAULT_EPSILON)


def knn_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy, precision, recall and AUC of the five-neighbour vote."""
    study, feats = _study_features(spark, folder)
    return knn_study.holdout_report(study, feats, knn_study.BASELINE_K, "uniform")


def _oof(spark, folder):
    study, feats = _study_features(spark, folder)
    return study._cached("knn_out_of_fold", lambda: knn_study.out_of_fold_predictions(study, feats))


def knn_out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold votes of all 40 grid candidates for every modelling row."""
    return _oof(spark, folder)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, fn, tn of each grid candidate on each fold."""
    return knn_study.fold_confusion(_oof(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each grid candidate on each fold."""
    return knn_study.fold_metrics(_oof(spark, folder))


def roc_auc_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Exact pooled out-of-fold AUC of each grid candidate."""
    return knn_study.pooled_auc(_oof(spark, folder))


def binned_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled out-of-fold AUC of each grid candidate from a one-pass histogram."""
    from tabmodel.operators.metrics import binned_roc_auc as binned
    return binned(_oof(spark, folder), prepare.LABEL, "probability", knn_study.CANDIDATE)


def knn_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold F1 and accuracy of the 40 candidates, with ranks."""
    return knn_study.grid_scores(knn_study.fold_metrics(_oof(spark, folder)))


def knn_grid_search_f1(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate with the best mean fold F1."""
    return knn_study.best_candidate(knn_grid_scores(spark, folder), "f1")


def knn_grid_search_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate with the best mean fold accuracy."""
    return knn_study.best_candidate(knn_grid_scores(spark, folder), "accuracy")


def knn_tuned_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The F1-chosen candidate refitted on training rows, scored on the holdout."""
    study, feats = _study_features(spark, folder)
    k, weights = knn_study.chosen(knn_grid_scores(spark, folder), "f1")
    scores = knn_study.holdout_report(study, feats, k, weights)
    return scores.select(F.lit(k).cast("int").alias("n_neighbors"), F.lit(weights).alias("weights"),
                         "accuracy", "precision", "recall", "auc")


def knn_cross_validated_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fold-mean metrics and pooled AUC of the accuracy-chosen candidate."""
    oof = _oof(spark, folder)
    k, weights = knn_study.chosen(knn_grid_scores(spark, folder), "accuracy")
    return knn_study.cross_validated_report(oof, k, weights).select(
        F.col("n_neighbors").cast("int"), "weights", "accuracy", "precision", "recall", "auc")


def knn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Three-stage neighbour report on the variant (late label) modelling table."""
    return knn_study.knn_report(Study(spark, folder, variant="late_label"))


def knn_report_study_table(spark: SparkSession, folder: str) -> DataFrame:
    """Three-stage neighbour report on the main modelling table."""
    return knn_study.knn_report(Study(spark, folder))


# ---------------------------------------------------------------- streams and files

def incremental_area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The area roll-up kept up to date from tract rows read as a stream."""
    from tabmodel.streaming.tracts import incremental_rollup
    schema = tables.read_table(spark, folder, tables.TRACTS).schema
    return incremental_rollup(spark, tables.table_glob(folder, tables.TRACTS), schema,
                              _out(spark, folder, "incremental_rollup"))


def streaming_tract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Tract validation applied to rows read as a stream; returns the quarantine."""
    from tabmodel.streaming.tracts import streaming_validation
    schema = tables.read_table(spark, folder, tables.TRACTS).schema
    return streaming_validation(spark, tables.table_glob(folder, tables.TRACTS), schema,
                                _out(spark, folder, "streaming_validation"))


def write_rollup_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The area roll-up exported as workbooks, then read back from them."""
    from tabmodel.sources import xlsx
    rollup = prepare.rollup_tracts(tables.read_table(spark, folder, tables.TRACTS))
    target = _out(spark, folder, "rollup_workbooks")
    xlsx.write_workbooks(rollup, target)
    return xlsx.read_export(spark, target, rollup.schema)
