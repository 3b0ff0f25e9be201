"""Pipeline jobs. Each takes `(spark, tables_dir)`, applies operators to the source tables and returns a report.

Jobs that publish tables also take `lake_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module defines the expected results of the corresponding job module
in DuckDB SQL, as an independent reference implementation for tests.
"""
