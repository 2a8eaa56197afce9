"""Prepare, audit and analyze market bars (OHLCV candles) with Apache Spark.

``barflow.plans`` contains the runnable jobs. The other packages provide the ``DataFrame`` and
``Column`` functions that the jobs are built from.
"""

__version__ = "0.1.0"
