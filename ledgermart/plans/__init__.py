"""Pipeline entry points. Each takes a SparkSession and a read-only directory of tables and returns a DataFrame.

Reports also accept an open ``Warehouse``, and date-dependent reports take a ``period``. Plans that
run a job use the early 2018 periods in ``dates`` and write to a temporary warehouse under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
