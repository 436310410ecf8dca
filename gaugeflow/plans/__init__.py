"""Named jobs over a data folder: each takes ``(spark, root)`` and returns its result DataFrame.

Modules pair each job with reference SQL (``*_SQL``) for the same result
over the same tables, used by the tests to check the jobs in DuckDB.
"""
