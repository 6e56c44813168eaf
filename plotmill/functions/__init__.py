"""Builders for scalar Spark SQL expressions.

Each function takes SQL expressions and returns one for use with ``selectExpr`` or ``F.expr``. The
expressions use only built-in functions, so they run in generated code, and a table with several
hundred columns is planned with a single JVM call.
"""
