"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``. The tables
are wide and most rules apply to every measure, so parsing one expression per column keeps plan construction
fast. The same strings define the SQL functions in :mod:`hazecast.functions.catalog`.
"""
