"""Operators that turn raw documents, pages, vectors and conversations into training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
