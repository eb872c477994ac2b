"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this subpackage. Each operator documents how it handles nulls,
empty and very long texts, ties, duplicate rows, empty tables and column name collisions.
"""
