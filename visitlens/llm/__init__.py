"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with a general interface (DataFrames in and
out, parameters as arguments); ``jobs`` applies them to stored tables.
Nothing else in the library imports this subpackage.
"""
