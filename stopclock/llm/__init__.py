"""Operators that turn a web crawl into training data for language models.

They take and return DataFrames. Nothing else in the library imports this package.
"""
