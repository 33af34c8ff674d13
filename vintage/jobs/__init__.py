"""Jobs over a folder of tables: each takes ``(spark, base)``, where ``base`` holds
``<name>.parquet`` for every input table, and returns a DataFrame.

Each module also states, as SQL for DuckDB over the same tables (registered as
views under their names), what some of its jobs return; the tests compare the
two.
"""
