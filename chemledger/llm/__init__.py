"""Operators that turn raw text documents into training data.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents`` table of a folder of Parquet tables. Nothing else in the library
imports this package.
"""
