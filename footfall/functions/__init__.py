"""Spark SQL expression builders shared across jobs.

The helpers take and return SQL strings, so they can be nested and used in measure definitions
before a SparkSession exists. ``named_columns`` converts the strings to columns.
"""
