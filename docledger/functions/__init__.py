"""Reusable column expressions."""

from docledger.functions.columns import (
    as_long,
    blank_to_null,
    day_first_date,
    padded,
    plain_text,
)

__all__ = ["as_long", "blank_to_null", "day_first_date", "padded", "plain_text"]
