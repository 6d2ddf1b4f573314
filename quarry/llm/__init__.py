"""Preparing text corpora for language-model training.

Each module holds one operator with its own DataFrame interface and a job of
``(spark, root)`` that applies it to the tables under ``root``.  Nothing
outside this package imports it.
"""
