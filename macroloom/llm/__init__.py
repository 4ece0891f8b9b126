"""Operators that prepare text corpora for training language models.

They take DataFrames with `doc_id` and `text` columns. Nothing else in the library imports them.
"""
