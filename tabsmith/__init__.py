"""tabsmith: tabular cleaning, feature engineering, classification and reporting on Spark.

The package is organised by layer:

* ``sources``   declared schemas and schema-checked readers (Parquet, CSV, request rows);
* ``functions`` column expressions (date parsing, count coercion, codes, formatting);
* ``operators`` DataFrame operators (imputation, encoding, lookups, splits, model fitting);
* ``plans``     the three domain pipelines built from those pieces;
* ``streaming`` Structured Streaming versions of ingestion, scoring and request tallies;
* ``jobs``      one callable per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
