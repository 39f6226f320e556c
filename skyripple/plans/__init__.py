"""Predefined queries. Each takes a SparkSession and the directory containing the network's tables.

Queries that persist output write it to a new directory under `spark.checkpoint.dir` and return the
data read back from it. To keep a table across runs, call the underlying job with your own path.
"""
