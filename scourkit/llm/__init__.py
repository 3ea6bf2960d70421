"""Operators for preparing language-model training data.

Each module is one operator over ordinary DataFrames. Unless its docstring
says otherwise, a null text counts as an empty one, columns the operator does
not know pass through untouched, and a column it adds replaces one of the
same name that the input already had.
"""
