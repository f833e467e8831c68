"""Entry points that run each report and job against a folder of exported tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. The folder contains one ``<table>.parquet`` per
table and is never modified. Jobs that write tables use a new warehouse in the shared folder, and their
queries return the written data.

Each ``<QUERY>_SQL`` constant is an independent reference implementation in DuckDB SQL. Tests compare the
two results on the columns the SQL returns, which exclude those with implementation-defined values or layout.
"""
