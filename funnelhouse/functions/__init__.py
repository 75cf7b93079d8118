"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one for use in `selectExpr`, `where`
or `pyspark.sql.functions.expr`. The whole expression reaches the JVM in a single call, which keeps
query planning fast for wide tables. No function depends on the session time zone or ANSI mode.
"""
