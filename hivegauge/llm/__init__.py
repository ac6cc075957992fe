"""Operators that turn a web corpus into training data for language models.

See ``README.md`` in this package for the full list. They use the library's shared helpers for joins
and scratch tables, and nothing else in the library depends on them.
"""
