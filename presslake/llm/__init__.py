"""Operators that prepare a corpus for training language models.

Each module contains one DataFrame operator or a shared building block; ``jobs`` applies them to
the tables in a data directory. Nothing else in the library depends on this package.
"""
