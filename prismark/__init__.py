"""prismark: table profiling, feature engineering and classifier workflows on Spark.

The library turns raw labelled/unlabelled tables into profiles, cleaned and
encoded features, reproducible splits, fitted models and scored predictions.
Everything runs as DataFrame plans so that Catalyst prunes, pushes down and
partitions the work; Python only appears inside Arrow-batched tasks where a
per-image or per-block computation has no built-in expression.

Subpackages
-----------
functions  Column -> Column helpers (hash uniforms, titles, bins, safe maths).
operators  DataFrame -> DataFrame operators (profiles, statistics, encoders,
           splits, metrics, models, images).
sources    Declared table schemas, validating ingest jobs and sinks.
plans      The domain jobs: one function per named query, (spark, data_dir).
streaming  Structured Streaming jobs over the policy table.
"""

__version__ = "0.1.0"
