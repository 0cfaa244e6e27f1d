"""Named queries over a data directory containing one ``<table>.parquet`` per input table.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame; any other parameters
have defaults. Queries that write output take a ``target`` path. If it is omitted, they write to a
scratch directory on shared storage that exists for the lifetime of the application.
"""
