"""Row-level SQL expression builders that use only Spark's built-in functions.

Every function takes Spark SQL expressions (usually just column names) and returns an expression for
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A nested expression therefore needs one JVM
call instead of one per node, which matters for plans that are rebuilt in every micro-batch.
"""
