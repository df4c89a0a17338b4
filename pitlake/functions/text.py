"""Cleaning of raw text fields into typed values.

Raw extracts arrive as text.  These helpers turn a text column into a clean
string, number, date or flag with built-in expressions only, so they stay
inside whole-stage code generation and never fail a job on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case accented Latin letters and their ASCII folds, position by position.
ACCENTED = "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝ"
FOLDED = "AAAAAAEEEEIIIIOOOOOUUUUNCY"

# Any run of white space, the no-break space included.
_WS = r"[\s ]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col) -> Column:
    """Upper-case, fold accents to ASCII, collapse white space and trim.

    Empty text and the literal ``NAN`` become null.
    """
    s = F.trim(F.regexp_replace(F.translate(F.upper(_c(col)), ACCENTED, FOLDED), _WS, " "))
    return F.when((s == "") | (s == "NAN"), F.lit(None).cast("string")).otherwise(s)


def trim_text(col) -> Column:
    """Trim white space only; case and inner spacing are kept."""
    return F.regexp_replace(F.regexp_replace(_c(col), r"^[\s ]+", ""), r"[\s ]+$", "")


def slug(col) -> Column:
    """Category slug: accents folded, spaces to ``_``, lower case."""
    folded = F.translate(F.upper(_c(col)), ACCENTED, FOLDED)
    return F.lower(F.regexp_replace(F.trim(folded), " ", "_"))


def _number_text(col) -> Column:
    """Keep digits, minus, dot and comma; null when two or more separators remain."""
    s = F.regexp_replace(_c(col), r"[^0-9.,\-]", "")
    seps = F.length(s) - F.length(F.regexp_replace(s, r"[.,]", ""))
    return F.when(seps >= 2, F.lit(None).cast("string")).otherwise(F.regexp_replace(s, ",", "."))


def clean_number(col) -> Column:
    """Parse a number written with a dot or a decimal comma; failure is null.

    ``12,5`` is 12.5 and ``1,234`` is 1.234 (a comma is always decimal);
    ``1,234.50`` has two separators and is null.
    """
    return _number_text(col).try_cast("double")


def clean_money(col) -> Column:
    """Like :func:`clean_number`, as ``decimal(18,2)`` so sums are exact."""
    return _number_text(col).try_cast("decimal(18,2)")


def clean_int(col) -> Column:
    """Like :func:`clean_number`, truncated towards zero to an integer."""
    return clean_number(col).try_cast("int")


def clean_date(col) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; anything else is null."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def yes_flag(col) -> Column:
    """1 for ``SI`` (after cleaning), else 0."""
    return F.when(clean_text(col) == "SI", 1).otherwise(0)


def yes_no_flag(col) -> Column:
    """1 for ``SI``, 0 for ``NO``, null for anything else."""
    t = clean_text(col)
    return F.when(t == "SI", 1).when(t == "NO", 0).otherwise(F.lit(None).cast("int"))
