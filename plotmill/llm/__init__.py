"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with ``doc_id`` and ``text``. Those that add columns preserve all input
rows and columns, but overwrite any input column that has the same name as an output column. Unless
documented otherwise, a *word* is a run of characters other than ASCII whitespace.

Nothing else in the library depends on this package.
"""
