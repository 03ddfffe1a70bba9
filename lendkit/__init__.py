"""lendkit: loan-history preparation, model comparison and application decisions on Spark.

The package is organised by the kind of work:

- ``lendkit.sources``    readers for the loan tables, text exports and form posts
- ``lendkit.functions``  column expressions (missing tests, number parsing, keyed split)
- ``lendkit.operators``  DataFrame operators (profiling, fills, encodings, ROC area)
- ``lendkit.plans``      the two preparation recipes, model comparison and decisions
- ``lendkit.streaming``  Structured Streaming versions of validation and decisions
- ``lendkit.jobs``       one entry point per report, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
