"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` and ``pages`` tables.  Nothing outside this package
imports it.
"""
