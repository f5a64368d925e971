"""Entry points of the form ``query(spark, data_dir)`` over a directory of Parquet tables.

Features are returned as a single ``features`` array. Where supported, ``named=True`` returns one
column per feature instead.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
DuckDB reference implementation that the tests compare against.
"""
