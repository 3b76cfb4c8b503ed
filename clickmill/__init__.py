"""Clickstream analytics for an online store, on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame steps), ``plans`` (jobs that write
tables), ``streaming`` (Structured Streaming jobs); ``jobs`` has one
runnable job per report, taking ``(spark, warehouse)``.
"""
