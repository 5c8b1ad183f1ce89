"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``,
``where`` or ``spark.sql``. All expressions are evaluated in the JVM.
"""
