"""contrail: a flight on-time lakehouse on Apache Spark.

Monthly on-time CSV files land in a directory tree, stream into a raw Bronze
table, are scored against row-level data-quality rules into clean and rejected
Silver tables, and feed eight Gold aggregate tables. Every run ends with a tall
health report. All work is expressed as Spark DataFrame / SQL operators.

Layout:

* ``contrail.functions``  column expressions shared by many operators
* ``contrail.sources``    landing tree, archives, schema inference
* ``contrail.operators``  DataFrame -> DataFrame operators (quality, Gold, checks)
* ``contrail.streaming``  Structured Streaming Bronze and Silver
* ``contrail.plans``      multi-step jobs that read and write tables
* ``contrail.jobs``       one ``(spark, tables_dir)`` function per named job
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions of this package that run inside Python tasks (mapInPandas bodies,
# UDFs) are shipped by value, so executors need no installed copy of it.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
