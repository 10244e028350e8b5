"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Columns that an operator adds are
named in its docstring; extra columns of the input never clash with its
internal ones.
"""
