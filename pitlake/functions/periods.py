"""Academic periods: integers ``YYYYTT`` with term 00 (summer), 01 and 02."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_period(col) -> Column:
    """``YYYYTT`` text to an integer, null unless the term is 00, 01 or 02."""
    s = F.trim(_c(col).cast("string"))
    return F.when(s.rlike(r"^[0-9]{4}0[012]$"), s.cast("int"))


def period_year(col) -> Column:
    return F.floor(_c(col) / 100).cast("int")


def period_term(col) -> Column:
    return (_c(col) % 100).cast("int")


def is_summer(col) -> Column:
    return period_term(col) == 0


def period_ordinal(col, terms_per_year: int = 3) -> Column:
    """Consecutive numbering of periods.

    With three terms a year every term counts (year × 3 + term); with two
    only the regular terms do (year × 2 + term − 1).
    """
    if terms_per_year == 3:
        return period_year(col) * 3 + period_term(col)
    return period_year(col) * 2 + period_term(col) - 1


def period_gap(a, b, terms_per_year: int = 3) -> Column:
    """Number of periods from ``b`` to ``a``."""
    return period_ordinal(a, terms_per_year) - period_ordinal(b, terms_per_year)


def period_end_date(col) -> Column:
    """31 March, 31 July or 31 December of the period's year."""
    y = period_year(col)
    t = period_term(col)
    return (F.when(t == 0, F.make_date(y, F.lit(3), F.lit(31)))
            .when(t == 1, F.make_date(y, F.lit(7), F.lit(31)))
            .otherwise(F.make_date(y, F.lit(12), F.lit(31))))


def period_end_cutoff(col, lag_days: int = 15) -> Column:
    """Period-end snapshot date: the period end plus a settling lag."""
    return F.date_add(period_end_date(col), lag_days)
