"""Jobs of the form f(spark, data_dir, **params) -> DataFrame.

Each reads the stored tables of `data_dir`, takes them once per key, and runs an
operator. Where a job's result can be stated in plain SQL, the module carries that
SQL (DuckDB dialect, tables as views under their names) as a constant next to it.
"""
