"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Every operator takes a
DataFrame with a document id and a text column, reads no other column unless
its docstring names one, and treats a null text as an empty one.
"""
