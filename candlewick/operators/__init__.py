"""Batch operators: each takes and returns DataFrames and runs on Spark's built-in operators."""
