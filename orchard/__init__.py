"""orchard: tabular and text machine learning on Spark.

Every operator takes and returns DataFrames and runs on Spark SQL and MLlib:
load and clean delimited exports, profile columns and grouped outcome rates,
build features, make reproducible splits, fit and apply models, and evaluate
them.  Only model-sized values (coefficients, centres, label lists) ever reach
the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
