"""Operators that turn raw documents and web pages into training text.

Each module holds one operator, which takes DataFrames and returns a DataFrame.
``queries`` applies them to the tables of a data folder. Nothing else in the
library imports this package.
"""
