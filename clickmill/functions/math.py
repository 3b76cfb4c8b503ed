"""Rates and money arithmetic shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are added as the decimals they print as, so 19.99 is exactly 19.99.
# No decimal type spans all sizes, so each price goes to the sum of its band:
# lower bound, upper bound, and a type that holds every digit that a double in
# the band can have and leaves room for more than 10^10 prices of that size.
_BANDS = {
    "ones": (1.0, 1e9, "decimal(38,16)"),
    "billions": (1e9, 1e19, "decimal(38,8)"),
    "larger": (1e19, 1e27, "decimal(38,0)"),
}


def pct(numerator: Column, denominator: Column) -> Column:
    """``round(a / b * 100, 2)``, halves away from zero; NULL when b is 0 or NULL."""
    return F.round(numerator / F.nullif(denominator, F.lit(0)) * F.lit(100), 2)


def money_parts(price: Column) -> dict[str, Column]:
    """Per price, the columns to add up for :func:`money_total`."""
    size = F.abs(price)
    below_one = F.when(size < 1, price.try_cast("decimal(37,37)"))
    rounded = below_one.cast("decimal(18,18)")  # a double below 1 never rounds up to it
    return {
        "prices": price.isNotNull().cast("long"),
        "fractions": rounded,
        "finest": below_one - rounded,
        **{
            name: F.when((size >= low) & (size < high), price.try_cast(kind))
            for name, (low, high, kind) in _BANDS.items()
        },
        "largest": F.when(size >= 1e27, price),
    }


def money_total(sums: dict[str, Column]) -> Column:
    """The exact total of summed :func:`money_parts`, rounded to cents (half away from zero), as double.

    Totals beyond 10^16 are the nearest sum of doubles: a double of that size
    has no cents. NULL when there was no price.
    """
    def part(name: str, kind: str) -> Column:
        return F.coalesce(sums[name], F.lit(0)).try_cast(kind)

    finest = part("finest", "decimal(38,37)")
    coarse = finest.cast("decimal(19,18)")
    exact = (
        part("fractions", "decimal(34,18)") + part("ones", "decimal(34,18)") + part("billions", "decimal(34,18)") + coarse
    ).try_cast("decimal(37,19)")
    # What is still finer can only tip a total that lies exactly on half a cent.
    least = F.lit("0.0000000000000000001").cast("decimal(19,19)")
    tip = F.when(finest > coarse, least).when(finest < coarse, -least).otherwise(least - least)
    cents = F.round(exact + tip.cast("decimal(19,19)"), 2).cast("double")
    large = F.coalesce(sums["larger"], F.lit(0)).cast("double") + F.coalesce(sums["largest"], F.lit(0.0))
    small = F.coalesce(cents, sum((F.coalesce(sums[n], F.lit(0)).cast("double") for n in ("ones", "billions")), F.lit(0.0)))
    return F.when(sums["prices"] > 0, F.when(large == 0, small).otherwise(large + small))


def money_sum(price: Column) -> Column:
    """Aggregate: exact sum of prices of any size, rounded to cents, as double; NULL without prices."""
    return money_total({name: F.sum(part) for name, part in money_parts(price).items()})


def round_price(price: Column) -> Column:
    """A price rounded to cents, halves away from zero."""
    return F.round(price, 2)
