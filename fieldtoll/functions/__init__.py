"""Expression builders that use only built-in Spark functions and never raise on bad input.

Most take and return Spark SQL strings for use in `selectExpr`, `where` and `expr`. Every `Column`
operation is a JVM call, so cleaning twenty columns would take thousands of calls, while SQL strings
take one per column. `measures` provides shared grouping keys and aggregates.
"""
