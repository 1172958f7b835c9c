"""Column expressions composed of built-in Spark functions.

Arguments are column names or Spark SQL expressions, passed as strings.
"""
