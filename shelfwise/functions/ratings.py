"""Parsing raw rating text.

A raw rating is text.  After trimming white space it is usable only when it is
a plain decimal number (optional sign, digits, optional fraction, optional
exponent).  Words, 'NaN' and 'Infinity' are not decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_rating(raw: Column) -> Column:
    """The rating as a finite double, or NULL when the text is missing or not a decimal number."""
    return parse_trimmed(trim_space(raw))


def parse_trimmed(text: Column) -> Column:
    """``parse_rating`` of text without white space around it."""
    casted = text.try_cast("double")
    finite = ~F.isnan(casted) & (F.abs(casted) < F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, casted)


def rejection_reason(raw: Column) -> Column:
    """'missing', 'unparseable', 'not_positive' or NULL (usable), the first rule that applies."""
    return reason_of(trim_space(raw), parse_rating(raw))


def reason_of(text: Column, rating: Column) -> Column:
    """``rejection_reason`` from the trimmed text and the rating parsed from it."""
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit("missing"))
        .when(rating.isNull(), F.lit("unparseable"))
        .when(rating <= F.lit(0.0), F.lit("not_positive"))
    )
