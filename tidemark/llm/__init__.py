"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; ``queries`` binds them
to a folder of tables.  Nothing outside this subpackage imports it.
"""
