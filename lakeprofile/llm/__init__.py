"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to whole stored tables.  Nothing else in the library imports
this package.
"""
