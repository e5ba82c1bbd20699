"""Operators that turn a large text corpus into training data for language models.

The rest of the library does not depend on this subpackage. Its README describes the operators.
"""
