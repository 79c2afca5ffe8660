"""Money texts as exact decimals.

Both feeds send money as text: ``35.10``, ``35.1``, `` 35 ``, ``1,250.00``, and now
and then junk such as ``N/A`` or ``12..50``. Every query reads them with the same
rule, so the reading lives here as plain column expressions that stay inside
whole-stage code generation.

Rule: remove surrounding white space and commas that sit between two digits; what
is left must be an optional ``-``, digits, and optionally ``.`` followed by one to
three digits. Anything else (including more than three decimals) is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"
CENTS = "decimal(18,2)"
WIDE_CENTS = "decimal(38,2)"
WIDE_MONEY = "decimal(38,3)"

# A money text in its canonical two-decimal form.
PLAIN_TWO_DECIMALS = r"^-?[0-9]+\.[0-9]{2}\z"
# What a money text must look like to be read at all. Every comma stands between two digits.
READABLE_MONEY = (r"^[ \t\n\x0B\f\r]*-?(?![0-9,]*,(?![0-9]))[0-9][0-9,]*(\.[0-9](,?[0-9]){0,2})?"
                  r"[ \t\n\x0B\f\r]*\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around texts: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_money(c: Column | str, to: str = MONEY) -> Column:
    """Exact value of a money text, or null when it is null or unreadable.

    One pattern decides, on the text as it stands. Filters repeat this expression for every
    column that they derive from it, so it has to stay short: Java never compiles a generated
    method of more than 8,000 bytes, and runs it many times slower.
    """
    t = _col(c)
    return F.when(t.rlike(READABLE_MONEY), F.replace(t, F.lit(","), F.lit("")).try_cast(to))


def money_unreadable(c: Column | str) -> Column:
    """True for a non-null text that :func:`parse_money` cannot read."""
    return _col(c).isNotNull() & parse_money(c).isNull()


def is_plain_money(c: Column | str) -> Column:
    """True when the raw text is exactly ``-?digits.dd`` with nothing around it."""
    return _col(c).rlike(PLAIN_TWO_DECIMALS)


def round_cents(c: Column | str, to: str = CENTS) -> Column:
    """Round half-to-even to cents (banker's rounding), as a decimal of type ``to``."""
    return F.bround(_col(c), 2).cast(to)


def sum_cents(c: Column | str) -> Column:
    """Exact sum rounded half-even to cents; an empty or all-null group gives 0.00."""
    return F.coalesce(round_cents(F.sum(_col(c)), WIDE_CENTS), F.lit(0).cast(WIDE_CENTS))


def sum_exact(c: Column | str, to: str = WIDE_CENTS) -> Column:
    """Exact sum as ``to``; an empty or all-null group gives zero."""
    return F.coalesce(F.sum(_col(c)).cast(to), F.lit(0).cast(to))


def readable_zero(c: Column | str) -> Column:
    """True when the text reads as the number zero (``0``, ``0.0``, `` 0.00 ``)."""
    return F.coalesce(parse_money(c) == 0, F.lit(False))
