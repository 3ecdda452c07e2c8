"""Marketplace and retail analytics as distributed Spark DataFrame jobs.

Subpackages: ``sources`` (fixed schemas, table access, loaders, JSON payloads, export),
``functions`` (shared column expressions), ``operators`` (distributed ordering and quantiles,
item sets, histograms, descriptive statistics, optimisation), ``plans`` (the analyses) and
``streaming`` (incremental jobs). Every analysis is ``f(spark, source, **params) -> DataFrame``.
"""

__version__ = "0.1.0"
