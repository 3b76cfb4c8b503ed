"""Display text for headline numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(count: Column) -> Column:
    """An integer with ',' between groups of three digits (1234567 -> '1,234,567')."""
    return F.format_number(count, 0)


def percent_text(rate: Column) -> Column:
    """A rate as the shortest text that reads back to the same double, then '%'.

    Spark renders doubles with at least one digit after the point, so 150
    gives '150.0%' and 28.57 gives '28.57%'.
    """
    return F.concat(rate.cast("string"), F.lit("%"))


def money_text(amount: Column) -> Column:
    """A dollar amount as '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
