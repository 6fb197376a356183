"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that write tables use a new temporary warehouse in the scratch directory and return the
written data. Each query expressible in SQL has a DuckDB reference statement next to it. The SQL
is derived from the definition, independently of the Spark plan, and the tests compare the results.
"""
