"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames and a function of
``(spark, root)`` that runs it over the tables in a folder.
"""
