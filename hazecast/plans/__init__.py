"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that wraps a job runs it and writes its output tables to a new directory under
``spark.checkpoint.dir``. Date-dependent jobs take the date as an optional argument.
"""
