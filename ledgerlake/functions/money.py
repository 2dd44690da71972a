"""Decimal arithmetic that stays exact until the value is stored.

Spark widens decimal products and, beyond 38 digits, cuts the scale to as
little as 6 places, which would round twice. Operands are therefore narrowed
to types whose product still fits, and the result is rounded half-up once,
when cast to the stored type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY = "decimal(18,4)"
PRICE = "decimal(18,6)"
AMOUNT = "decimal(18,4)"
PERCENT = "decimal(10,4)"
TOTAL = "decimal(28,4)"

# quantity(18,4) x price(18,6) is exact at 10 places; 17 integer digits is
# more than any amount the stored (18,4) column can hold.
EXACT_GROSS = "decimal(27,10)"
# A fee term (amount x rate) keeps 16 places and 14 integer digits.
EXACT_TERM = "decimal(30,16)"
# Operands of percentages: 20 integer digits, 10 places.
RATIO_OPERAND = "decimal(30,10)"


def store(c: Column, type_name: str) -> Column:
    """Round half-up to the scale of ``type_name`` and cast to it."""
    scale = int(type_name.split(",")[1].rstrip(")"))
    return F.round(c, scale).cast(type_name)


def exact_gross(quantity: Column, price: Column) -> Column:
    return (quantity * price).cast(EXACT_GROSS)


def exact_term(gross: Column, rate: Column) -> Column:
    return (gross * rate).cast(EXACT_TERM)


def share_of(part: Column, whole: Column, amount: Column) -> Column:
    """``part * amount / whole`` to 18 places; NULL when ``whole`` is 0 or NULL.

    ``part * amount`` may need more than 38 digits, and a quotient taken first
    is cut before it is multiplied. So the amount is split into a multiple of
    the whole and a remainder, and the remainder's product is split again.
    """
    part, whole = part.cast(QUANTITY), F.nullif(whole.cast(QUANTITY), F.lit(0).cast(QUANTITY))
    amount = amount.cast(TOTAL)

    def times(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b).cast("decimal(18,0)")

    multiple = times(amount, whole)
    product = part * (amount - multiple * whole).cast(QUANTITY)
    units = times(product, whole)
    rest = F.try_divide((product - units * whole).cast("decimal(22,8)"), whole).cast("decimal(20,18)")
    return ((part * multiple + units).cast("decimal(38,18)") + rest).cast("decimal(38,18)")


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, rounded half-up to 4 places.

    NULL when ``whole`` is 0 or NULL, and when the percentage cannot fit
    ``decimal(10,4)``. Weights in an account whose signed total is near zero can
    reach millions of percent; they are reported as unknown rather than failing
    the whole load.
    """
    part, whole = part.cast(RATIO_OPERAND), whole.cast(RATIO_OPERAND)
    fits = F.abs(part) < F.abs(whole) * 10_000
    # Counted in ten-thousandths of a percent, with the remainder for the rounding.
    scaled = (part * F.lit(1_000_000)).cast("decimal(38,10)")
    units = F.call_function("div", F.when(fits, scaled), F.when(fits, whole))
    rest = scaled - (units.cast("decimal(12,0)") * whole).cast("decimal(38,10)")
    away = F.when((scaled < 0) == (whole < 0), 1).otherwise(-1)
    rounded = units + F.when(2 * F.abs(rest) >= F.abs(whole), away).otherwise(0)
    return (rounded.cast("decimal(12,0)") * F.lit(Decimal("0.0001"))).try_cast(PERCENT)
