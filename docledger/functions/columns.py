"""Column expressions shared by the jobs.

Everything here builds JVM-side ``Column`` expressions, so the jobs stay inside
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` ends a pattern, as ``$`` would let a final line feed pass.
# An integer written as plain decimal digits, optionally negative.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A sale date written day-first with one or two digit day and month.
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
# The parse pattern for that form; it accepts padded and unpadded parts.
DAY_FIRST_DATE_FORMAT = "d-M-yyyy"


def as_long(text: Column) -> Column:
    """Integer text to ``bigint``; anything else, or an overflow, to null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_is(value: Column, kind: str) -> Column:
    """Whether a variant holds a value of this type, such as ``STRING``; an integer is a ``BIGINT``."""
    return F.coalesce(F.schema_of_variant(value) == kind, F.lit(False))


def json_text(value: Column) -> Column:
    """A JSON string's text; anything else is null."""
    return F.when(json_is(value, "STRING"), F.try_variant_get(value, "$", "string"))


def json_long(value: Column) -> Column:
    """A JSON integer, or a string of decimal digits, as ``bigint``; anything else is null."""
    text = F.try_variant_get(value, "$", "string")
    quoted = json_is(value, "STRING") & text.rlike(r"^[0-9]+\z")
    return F.when(json_is(value, "BIGINT") | quoted, text.try_cast("bigint"))


def day_first_date(text: Column) -> Column:
    """``d-m-yyyy`` text to a date; other forms and impossible dates to null."""
    return F.when(
        text.rlike(DAY_FIRST_DATE_TEXT),
        F.try_to_date(text, DAY_FIRST_DATE_FORMAT),
    )


def blank_to_null(text: Column) -> Column:
    """An empty element text reads as missing."""
    return F.nullif(text, F.lit(""))


def plain_text(value: Column) -> Column:
    """A value as unformatted text, with null printed as nothing."""
    return F.coalesce(value.cast("string"), F.lit(""))


def padded(value: Column, width: int) -> Column:
    """Right-pad with spaces, or cut, to ``width`` characters; null prints as spaces."""
    return F.rpad(plain_text(value), width, " ")


def padded_whole(value: Column, width: int) -> Column:
    """Right-pad with spaces to at least ``width`` characters, never cutting; null prints as spaces."""
    text = plain_text(value)
    return F.rpad(text, F.greatest(F.lit(width), F.length(text)), F.lit(" "))


def signed_amount(amount: Column) -> Column:
    """Amounts are summed as written; null adds nothing."""
    return F.coalesce(amount, F.lit(0).cast("bigint"))
