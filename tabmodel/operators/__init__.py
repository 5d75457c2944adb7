"""DataFrame-to-DataFrame operators and the study's estimators."""
