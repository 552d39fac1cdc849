"""logweave: log analytics on Apache Spark.

Subpackages: ``functions`` (column expressions and parameter checks),
``operators`` (DataFrame -> DataFrame building blocks), ``sources`` (tables,
saved results and output folders), ``plans`` (the jobs) and ``streaming``
(Structured Streaming jobs).
"""
