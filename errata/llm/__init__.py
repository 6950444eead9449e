"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole stored tables.  Nothing else in the package depends on this subpackage.
"""
