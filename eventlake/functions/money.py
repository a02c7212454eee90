"""Sum monetary amounts in cents, rounding only the final total (half away from zero).

Cents are stored as doubles. Whole cents sum exactly in any order below 2**53, fractional cents are
preserved, and extremely large amounts neither overflow nor get dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, signum, when

# Fractions of a cent smaller than this are floating-point error, as in 0.07 * 100.
ROUNDING_TOLERANCE = 1e-5


def to_cents(amount: Column | str) -> Column:
    cents = (col(amount) if isinstance(amount, str) else amount) * 100
    return when(F.abs(cents - rint(cents)) < ROUNDING_TOLERANCE, rint(cents)).otherwise(
        cents
    )


def from_cents(cents: Column) -> Column:
    # The signed tolerance makes halves round away from zero; adding 0.0 normalizes -0.0 to 0.0.
    return rint(cents + signum(cents) * ROUNDING_TOLERANCE) / 100.0 + 0.0


def sum_money(amount: Column | str) -> Column:
    """Return the sum of the amounts rounded to cents, or null if all of them are null."""
    return from_cents(F.sum(to_cents(amount)))
