"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Operators read only their documented columns, so other column names never conflict. Empty input
produces empty output.
"""
