"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Job queries run the job in a scratch directory and read back its output. Streaming jobs are replayed over the archived
tables. The `..._SQL` constant next to a query is its DuckDB reference implementation, which the tests compare against.
"""
