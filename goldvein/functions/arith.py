"""Arithmetic that must match warehouse integer and decimal rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    num, den = _col(numerator).cast("long"), _col(denominator).cast("long")
    return F.when(den != 0, F.call_function("div", num, den))


def int_mean(c: Column | str) -> Column:
    """Aggregate: integer mean of non-NULL values (sum divided by count, truncated)."""
    col = _col(c)
    return int_div(F.sum(col.cast("long")), F.count(col))


def percent_of(part: Column | str, whole: Column | str, places: int = 2, as_type: str = "double") -> Column:
    """100 x part / whole of two whole numbers, rounded once, half away from zero; NULL for a zero whole.

    The quotient in units of the last place is found by whole-number arithmetic, so no digit beyond
    it is ever rounded first.
    """
    whole_number = "decimal(38,0)"
    p, w = _col(part).cast(whole_number), _col(whole).cast(whole_number)
    top = (F.abs(p) * F.lit(200 * 10**places) + F.abs(w)).cast(whole_number)
    bottom = F.when(w != 0, (F.abs(w) * F.lit(2)).cast(whole_number))
    units = ((top - top % bottom).cast(whole_number) / bottom).cast(whole_number)
    signed = F.when((p < 0) != (w < 0), -units).otherwise(units)
    return (signed / F.lit(10**places)).cast(f"decimal(38,{places})").cast(as_type)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price truncated to an integer: a positive price is kept; else sales / quantity when both are positive.

    The exact price is sales / quantity; truncating it toward zero is integer
    division of two positive numbers, so no decimal arithmetic is needed.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(p > 0, p).when((s > 0) & (q > 0), F.call_function("div", s, q).cast("int"))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str, tolerance: float = 0.01) -> Column:
    """Sales rebuilt as quantity x price when missing, non-positive or off by more than ``tolerance``.

    Rebuilding needs a positive quantity and a positive exact price.  A price
    derived from sales / quantity reproduces the sales exactly, so only a
    positive recorded price can trigger a rebuild, and with integer sales,
    quantity and price "off by more than 0.01" means "not equal".  The result
    is NULL when it does not fit an integer.  Otherwise positive sales stay
    and anything else is NULL.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    rebuilt = q.cast("long") * p.cast("long")
    off = F.abs(s.cast("long") - rebuilt) > F.lit(tolerance)
    needs_rebuild = s.isNull() | (s <= 0) | off
    return (
        F.when((q > 0) & (p > 0) & needs_rebuild, rebuilt.try_cast("int"))
        .when(s > 0, s)
    )
