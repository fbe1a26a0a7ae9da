"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of input tables.

All operators process texts of any length without truncation and return an empty result for empty input. Each
operator documents how it handles nulls, ties, duplicate rows and extra columns.
"""
