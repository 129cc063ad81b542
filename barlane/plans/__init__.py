"""Predefined plans that run the jobs and reports against a directory of stored tables.

Each plan takes a Spark session and that directory and returns a DataFrame. The directory is never
modified: job output goes to a new path under `spark.checkpoint.dir`. If a plan's result can be
expressed in SQL, `sql/` contains a reference query of the same name to test it against.
"""
