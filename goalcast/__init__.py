"""Football goal forecasting on Apache Spark: load results, derive features, train forests, score fixtures."""

__version__ = "0.1.0"
