"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

They run the operators and jobs with default settings. Any output is written to a scratch directory
that lasts for the lifetime of the application. To persist it, pass `out_dir` where a query
accepts one, or call the underlying job.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, wherever the result can be
expressed in SQL. The tests validate the queries against this reference implementation.
"""
