"""Builders for Spark SQL expressions.

Each function takes its operands as SQL strings and returns an expression string for use with
``selectExpr``, ``where`` or ``with_columns``. All of them behave the same with ANSI mode on or off.

SQL strings produce the same plans as ``Column`` objects, but need one JVM call per expression rather
than several per operator, which keeps plan construction fast for wide indicator tables.
"""
