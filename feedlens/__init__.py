"""Product analytics on Spark for an app with a news feed and a messenger.

The package is layered, and each layer depends only on those listed before it:

``functions``
    Column expressions: metrics, date and time arithmetic, hashes, tail probabilities.
``sources`` and ``sinks``
    Schema-validating readers and idempotent writers.
``operators``
    DataFrame transformations.
``plans`` and ``streaming``
    Batch and streaming jobs, each called as ``job(spark, data_dir, ...)``.
"""

__version__ = "0.1.0"
