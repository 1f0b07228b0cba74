"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Operators read only their documented columns, so extra columns may
have any name. Operators that filter or rewrite documents pass all extra columns through unchanged.
"""
