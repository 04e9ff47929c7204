"""Spark SQL expression builders.

Each function takes and returns SQL strings, so business rules can be kept as plain data and still
compile to native, code-generated expressions. None depends on the session time zone.
"""
