"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames and handles null and empty texts, repeated rows, empty
tables and extra columns as its docstring states.
"""
