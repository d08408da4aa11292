"""Spark SQL expression builders. Each takes and returns SQL strings and is independent of the session time zone."""
