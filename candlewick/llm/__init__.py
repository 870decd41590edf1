"""Operators and a pipeline that turn crawled text into training data.

Each module holds one operator with a general interface (any DataFrame, any column names);
``jobs`` applies them to the landed tables.
"""
