"""Preparation of text corpora for training language models: de-duplication, filtering, mixing,
formatting, archiving, packing and vector search, as Spark jobs.

Nothing else in the library depends on this subpackage.
"""
