"""Tests for the operators that prepare training text."""
