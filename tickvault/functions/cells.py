"""Serving-table cells: prices and timestamps stored as UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.functions.ticks import parse_close_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_price_cell(cell) -> Column:
    """Cell text (plain or exponent notation) to a finite double, else null."""
    return parse_close_text(cell)


def encode_price_cell(price) -> Column:
    """Double to cell text; reads back to the same double."""
    return _col(price).cast("string")
