"""Number formatting and rounding that match text reports exactly.

`format_number` with a fixed pattern rounds half to even on the exact binary
value of a double, which is how the report texts are defined.  Spark's
`bround` and `format_string` do not (they round the decimal string, or half
up), so every report number goes through `fmt`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(places: int) -> str:
    return "0" if places == 0 else "0." + "0" * places


def fmt(col: Column, places: int) -> Column:
    """Text of `col` with `places` decimals, no grouping; null stays null."""
    return F.call_function("format_number", col, F.lit(_pattern(places)))


def round_half_even(col: Column, places: int) -> Column:
    """`col` rounded to `places` decimals, half to even on the binary value."""
    return fmt(col, places).cast("double")


def hundredths(col: Column) -> Column:
    """A score such as 0.87 as the exact integer 87."""
    return F.round(col * 100).cast("long")


def mean_hundredths(score: Column) -> Column:
    """Mean of scores in integer hundredths, half up, as a double.

    The sum of integers is exact, so the result does not depend on how the
    rows are split between tasks.  Null if no score is present.
    """
    return mean_hundredths_from(F.sum(hundredths(score)), F.count(score))


def mean_hundredths_from(total: Column, n: Column) -> Column:
    """Same as `mean_hundredths` from a precomputed sum and count.

    `(2*sum + n) div (2*n)` is computed with exact integer division.
    """
    q = F.call_function("div", total * 2 + n, n * 2)
    return F.when(n > 0, q / F.lit(100.0))
