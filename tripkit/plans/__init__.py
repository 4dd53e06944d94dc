"""Reports, quality checks, table layouts and batch jobs over the landed trip tables.

Each plan has a DataFrame-level function (tables in, result out) and a ``run_*`` function taking a Spark
session and the folder holding the landed tables.
"""
