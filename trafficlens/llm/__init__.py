"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a general function over DataFrames, and a thin job function of
``(spark, tables_dir)`` that applies it to a whole table. Nothing else in the library imports
this subpackage.
"""
