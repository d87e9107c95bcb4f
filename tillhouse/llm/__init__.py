"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this package. The package's `README.md` describes each
operator, and `queries` provides a predefined job for each.
"""
