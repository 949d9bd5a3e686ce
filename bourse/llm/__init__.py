"""Preparing text corpora for language-model training on Spark.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` table of a data folder.
"""
