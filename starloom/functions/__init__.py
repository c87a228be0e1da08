"""Spark SQL expression builders for parsing, cleaning and validating individual values.

Every function takes a Spark SQL expression string and returns another, so calls can be nested and passed
directly to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. Strings are used instead of
``Column`` objects because the expressions are applied to tables of up to a hundred columns, where
building them node by node takes thousands of JVM calls. Nulls propagate unless documented
otherwise, and no expression depends on ``spark.sql.ansi.enabled``.
"""
