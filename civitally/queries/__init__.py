"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries read the tables declared in ``sources.datasets`` and never modify them; loads and rewrites
run on copies in a scratch warehouse. Dates and other parameters are keyword arguments with
defaults in ``queries.defaults``. Each module has a matching ``*_sql`` module with reference
implementations in DuckDB SQL, and the tests compare the results of the two.
"""
