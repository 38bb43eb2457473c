"""visitlens: classify web visitors by the domains they visit, on Spark.

The package turns raw browsing histories (a visitor id plus a list of visited
URLs) into domain-count features, trains and cross-validates multiclass
logistic models with Spark ML, and applies a saved model to batch tables,
posted request batches and Structured Streaming sources.

Layout:

* ``functions``  - Column -> Column building blocks (domain rule, JSON
  acceptance, label checks).
* ``sources``    - schemas and readers for history tables, JSON lines,
  message dumps and request logs.
* ``operators``  - DataFrame -> DataFrame analytics over histories.
* ``plans``      - Spark ML stages, pipelines, training and scoring.
* ``streaming``  - stream sources, sinks and scoring queries.
* ``jobs``       - runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
