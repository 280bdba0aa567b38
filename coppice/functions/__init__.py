"""Builders for row-level Spark SQL expressions.

Every function takes column names or expressions as strings and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. The expressions compose through string formatting and run entirely in the JVM.
"""
