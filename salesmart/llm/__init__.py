"""Operators that turn a text corpus into training data.

Nothing outside this package depends on it.
"""
