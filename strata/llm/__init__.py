"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
a job of ``(spark, root)`` that applies it to the tables in ``root``.
"""
