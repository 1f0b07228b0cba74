"""Predefined jobs over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that persist data write to an empty store in the shared scratch folder and return the rows read back from it.
"""
