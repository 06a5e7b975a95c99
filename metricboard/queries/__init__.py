"""Predefined queries: the library's jobs configured for one deployment, exposed as functions of (spark, data_dir).

``data_dir`` contains the input tables and is treated as read-only. Queries that persist tables write to a new
warehouse in the session's shared directory and return the results read back from it.

Each query with an exactly reproducible result has a matching ``..._SQL`` constant containing a reference
implementation in plain DuckDB SQL. The tests compare the two.
"""
