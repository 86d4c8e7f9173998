"""Preparing text corpora for language-model training on Spark.

Each module holds one operator: a function from DataFrame to DataFrame with
its own options.  ``jobs`` applies the operators to whole stored tables.
"""
