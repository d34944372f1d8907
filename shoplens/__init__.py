"""Commerce analytics on Spark.

Batch and streaming jobs over three raw feeds of a mobile shop: the app
posts received by the log collector (``app_log``), the shop database's
row-change log (``binlog``) and the writes to the staff search index
(``doc_mutations``).  Every job is a function from DataFrames to
DataFrames; ``shoplens.plans`` holds the named reports and
``shoplens.streaming`` the continuously running pipelines.
"""

__all__ = ["defaults"]
