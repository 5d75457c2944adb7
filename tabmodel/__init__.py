"""tabmodel: area-level tabular modelling on Spark.

Takes raw area tables (census tracts with food-access flags, an area survey
exported as text, and area health outcomes) through cleaning, roll-up and
joining into one modelling table, explores correlations, and trains, tunes and
scores nearest-neighbour, RBF support vector machine and random forest
classifiers with reproducible splits, stratified folds and exact metrics.

Every operator is a function over Spark DataFrames; nothing row-level passes
through the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
