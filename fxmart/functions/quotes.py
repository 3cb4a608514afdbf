"""Parsing and validating published quotes.

A quote is the price of ``Nominal`` units, written with a decimal comma. The
loader keeps eight currencies, turns the text into ``decimal(10,4)`` and
derives the price of one unit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight currency codes loaded into rates (exact, case-sensitive).
KEPT_CODES = ("USD", "EUR", "GBP", "CNY", "JPY", "CHF", "HKD", "TRY")

# Largest magnitude a decimal(10,4) column holds.
MAX_RATE = Decimal("999999.9999")

# A plain decimal once the comma became a point: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"

MALFORMED_VALUE = "malformed_value"
OVERFLOW = "overflow"
BAD_NOMINAL = "bad_nominal"
DUPLICATE_CODE = "duplicate_code"
UNKNOWN_CODE = "unknown_code"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_kept(code, codes=KEPT_CODES) -> Column:
    """True for one of ``codes`` exactly; NULL for a NULL code (dropped by a filter)."""
    return _col(code).isin(list(codes))


def decimal_text(value) -> Column:
    """The quote with its decimal comma turned into a point."""
    return F.translate(_col(value), ",", ".")


def value_problem(value) -> Column:
    """'malformed_value', 'overflow' or NULL for a quote text; NULL quotes are fine.

    The text is parsed once; a plain decimal too long for the wide decimal
    counts as an overflow too.
    """
    v = _col(value)
    text = decimal_text(v)
    wide = text.try_cast("decimal(38,10)")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(~text.rlike(PLAIN_DECIMAL), F.lit(MALFORMED_VALUE))
        .when(F.coalesce(F.abs(wide) > F.lit(MAX_RATE), F.lit(True)), F.lit(OVERFLOW))
    )


def nominal_problem(nominal) -> Column:
    """'bad_nominal' when a non-NULL nominal is not a positive integer, else NULL."""
    n = _col(nominal)
    positive = n.rlike(DIGITS) & F.coalesce(n.try_cast("int") > 0, F.lit(False))
    return F.when(n.isNotNull() & ~positive, F.lit(BAD_NOMINAL))


def parse_value(value) -> Column:
    """Quote text as ``decimal(10,4)`` (NULL when it does not parse)."""
    return decimal_text(value).try_cast("decimal(10,4)")


def parse_nominal(nominal) -> Column:
    """Nominal text as ``int`` (NULL when it does not parse)."""
    return _col(nominal).try_cast("int")


def rate_per_unit(value, nominal) -> Column:
    """``value / nominal`` rounded half-up to 4 places; NULL when either is NULL or nominal is 0."""
    v, n = _col(value), _col(nominal)
    return F.when(n != 0, (v / n).cast("decimal(10,4)"))
