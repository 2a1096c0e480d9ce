"""Reading and printing feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a reader accepts as a number: decimal or scientific notation, or
# NaN / infinity, with surrounding white space.
NUMBER_TEXT = (r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
               r"|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$")


def value_text(value: Column) -> Column:
    """A typed feature value as the feature log prints it.

    Integers print as decimal integers; doubles as the shortest text that reads
    back as the same double, e.g. ``0.5``, ``0.3333333333333333``, ``1.0E-4``.
    """
    return value.cast("string")


def read_number(text: Column) -> Column:
    """The double a value text stands for, or null when it is not a number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    lowered = F.lower(trimmed)
    special = (F.when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
               .when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
               .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf"))))
    return F.when(text.rlike(NUMBER_TEXT), F.coalesce(special, trimmed.try_cast("double")))
