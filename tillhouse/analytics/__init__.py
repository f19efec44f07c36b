"""Reports over the star schema and the audit logs.

Every report takes ``(spark, source)``, where the source is a directory of Parquet tables, a ``Warehouse`` or a
dict of DataFrames. ``sql/`` contains an equivalent DuckDB query for each report; the tests compare their results.
"""
