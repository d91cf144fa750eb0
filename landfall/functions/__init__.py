"""Spark SQL expression builders.

Each takes column names or expressions as strings and returns a SQL string for use in ``selectExpr``, ``where`` or
``spark.sql``. All use built-in functions only and give the same result with ANSI mode on or off.
"""
