"""Operators for preparing large text corpora for language-model training.

Every operator takes a DataFrame and returns one; the functions that take
``(spark, tables_dir)`` run an operator over the whole ``documents`` (or
``embeddings``) table of a folder. Nothing outside this package imports it.
"""
