"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Every module holds one operator with its own interface
and a job ``(spark, source_dir) -> DataFrame`` that applies it to a whole table.
"""
