"""Amount predicates with the null and NaN rules of the alert jobs.

Spark orders NaN above every number, so ``NaN > 500`` is true there; the rules
here guard with ``isnan`` so that null and NaN are neither small nor large.
Zero and negative amounts (refunds) are small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(amount: Column) -> Column:
    """The amount, or null when it is null or NaN."""
    return F.when(amount.isNotNull() & ~F.isnan(amount), amount)


def below(amount: Column, bound: float, inclusive: bool) -> Column:
    a = usable(amount)
    test = a <= F.lit(bound) if inclusive else a < F.lit(bound)
    return F.coalesce(test, F.lit(False))


def above(amount: Column, bound: float, inclusive: bool) -> Column:
    a = usable(amount)
    test = a >= F.lit(bound) if inclusive else a > F.lit(bound)
    return F.coalesce(test, F.lit(False))
