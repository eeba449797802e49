"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a string ``text`` column. Other columns
are ignored or passed through, regardless of name. Nothing else in the library imports this package.
"""
