"""Display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(ratio: Column, decimals: int = 3) -> Column:
    """``ratio`` * 100 with ``decimals`` places and a trailing '%'; null stays null.

    Rounding follows the exact binary value of the double, so an exact tie
    goes to the even digit: 1/64 gives '1.562%'.
    """
    return F.when(ratio.isNotNull(), F.concat(F.format_number(ratio * F.lit(100.0), decimals), F.lit("%")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
