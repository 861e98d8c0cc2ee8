"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages) and
states in its docstrings what it does with nulls, empty texts, repeated rows
and empty tables.  ``jobs`` applies them to the tables of a folder.
"""
