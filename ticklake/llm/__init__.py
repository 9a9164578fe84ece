"""Operators that turn a raw web corpus into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator

- treats null text as an empty string and processes the full text without truncation,
- returns identical results for duplicate rows and an empty result for empty input,
- passes extra columns through, overwriting any that share a name with its output columns.
"""
