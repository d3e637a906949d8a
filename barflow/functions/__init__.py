"""Row-level SQL expression builders. Nothing here reads, shuffles or writes data.

Each function takes column names and returns a Spark SQL expression string for ``selectExpr``, ``where``
or ``pyspark.sql.functions.expr``. This sends the whole expression to the JVM in one call; building it from
``Column`` objects takes thousands of calls, which is slower than running a small query. Symbols, dates and
other values from users or data are never interpolated into the SQL: operators pass them as literal columns.
"""
