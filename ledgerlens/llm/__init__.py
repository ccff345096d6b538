"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; :mod:`.jobs`
binds them to a data folder.  Nothing outside this subpackage imports it.
"""
