"""The named jobs.  Each is a function of ``(spark, base_dir)`` that reads the
raw tables under ``base_dir`` and returns its result DataFrame.  Where a
job's result can be stated in SQL, a reference query for DuckDB over the
same tables (registered as views under their names) sits beside it as a
``*_SQL`` constant; the tests compare the two."""
