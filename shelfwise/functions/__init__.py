"""Column expressions shared by the operators.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it runs inside whole-stage code generation and never fails on
dirty text: text that does not parse gives NULL.
"""
from shelfwise.functions.dates import parse_invoice_time, parse_release_date
from shelfwise.functions.tokens import (
    exact_tokens,
    raw_pieces,
    strip_space,
    stripped_pieces,
)

__all__ = [
    "exact_tokens",
    "parse_invoice_time",
    "parse_release_date",
    "raw_pieces",
    "strip_space",
    "stripped_pieces",
]
