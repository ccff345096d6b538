"""Column expressions used across the ledger and assignment operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger types that take money out of the account; every other type
# (deposit, and unknown types such as fee, refund or interest) adds money.
DEBIT_TYPES = ("purchase", "withdrawal")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_amount(txn_type: str | Column = "txn_type", amount: str | Column = "txn_amount",
                  debit_types: tuple[str, ...] = DEBIT_TYPES) -> Column:
    """Amount with the sign its type gives it: debits negative, all else positive."""
    a = _col(amount)
    return F.when(_col(txn_type).isin(*debit_types), -a).otherwise(a)


def month_name_of(date: str | Column) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(_col(date), "MMMM")


def month_columns(date: str | Column = "txn_date") -> list[Column]:
    """``year``, ``month`` and ``month_name`` of a date column."""
    d = _col(date)
    return [F.year(d).alias("year"), F.month(d).alias("month"), month_name_of(d).alias("month_name")]


def calendar_month_columns(year: str | Column = "year", month: str | Column = "month") -> Column:
    """``month_name`` for a (year, month) pair."""
    return month_name_of(F.make_date(_col(year), _col(month), F.lit(1)))


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    return _col(year) * 12 + _col(month) - 1


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def rounded_quotient(num: str | Column, den: str | Column, scale: int,
                     precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    The quotient is formed in integers, ``(2|n| 10^s + |d|) div (2|d|)``, so no
    intermediate decimal rounding can move a value across a rounding boundary.
    NULL when either input is NULL or ``den`` is 0.
    """
    n, d = _dec(_col(num)), _dec(_col(den))
    two_n = F.abs(n) * F.lit(2 * 10 ** scale).cast("decimal(38,0)")
    two_d = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    units = _dec((two_n + F.abs(d) - F.pmod(two_n + F.abs(d), two_d)) / two_d)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = (signed / F.lit(10 ** scale).cast("decimal(38,0)")).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def truncated_quotient(num: str | Column, den: str | Column) -> Column:
    """Integer quotient truncated toward zero (-1.5 gives -1); NULL for a zero divisor."""
    n, d = _dec(_col(num)), _dec(_col(den))
    whole = (n - n % d) / d  # exactly divisible, so the decimal quotient is exact
    return F.when(d != 0, whole.cast("long"))


def grew_more_than(new: str | Column, old: str | Column, threshold: str) -> Column:
    """``new - old > threshold * |old|``, decided exactly in whole numbers.

    The threshold is a decimal string; as the fraction ``p / q`` the test is
    ``(new - old) * q > p * |old|``, with both sides as 38-digit integers, so
    no decimal scale is ever rounded away.
    """
    ratio = Fraction(threshold)
    diff = (_col(new) - _col(old)).cast("decimal(38,0)")
    base = F.abs(_col(old)).cast("decimal(38,0)")
    return diff * F.lit(ratio.denominator).cast("decimal(38,0)") > base * F.lit(ratio.numerator).cast("decimal(38,0)")
