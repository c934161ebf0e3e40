"""Spark SQL expression builders that take and return SQL strings.

A record has 79 fields. A ``selectExpr`` over SQL strings makes one JVM call per field, whereas
``Column`` trees make one per node, which takes seconds for a schema this wide. All expressions are
evaluated in the JVM and are independent of the session time zone.
"""
