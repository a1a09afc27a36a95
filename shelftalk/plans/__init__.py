"""Job entry points. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input directory is read-only. Jobs that write take an optional output location, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
