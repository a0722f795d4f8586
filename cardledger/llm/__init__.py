"""Operators that turn crawled pages and documents into training data.

Each module holds one operator; ``queries`` applies them to a folder of Parquet
tables. Nothing else in the library imports this subpackage.
"""
