"""Named reports: each reads the raw tables of a data folder and returns one DataFrame.

Every report is a function ``(spark, data_dir, **parameters)``; parameters
default to the shop's everyday values.  Where an independent SQL statement
can state a report's answer, it sits beside the report as a constant,
written for DuckDB over the raw tables registered as views.
"""
