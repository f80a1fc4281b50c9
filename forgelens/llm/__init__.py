"""Operators for preparing language-model training data, and the jobs that run them.

Each module holds one operator on DataFrames. Nothing else in the library
imports this package.
"""
