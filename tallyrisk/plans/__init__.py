"""Named queries over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Reports are composed from the operators. A query that wraps a job or a stream runs it to completion in
a new scratch directory and returns its output. Each query module's companion ``*_sql`` module defines the
same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
