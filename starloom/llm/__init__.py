"""Operators for preparing language-model training data.

Each module holds one operator on a DataFrame and a query that applies it to the
stored tables.  Nothing else in the library imports this package.
"""
