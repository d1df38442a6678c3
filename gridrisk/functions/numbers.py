"""Number parsing and metric choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridrisk.functions.text import WHITESPACE, _col, strip

# A signed decimal with an optional exponent: 12, -1, 1., .5, 1.5e3.
# Anything else (nan, inf, 1_000, 1,000, 0x10, 1d) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same with white space on either side, in one pass.
_PADDED_NUMBER = rf"\A[{WHITESPACE}]*({NUMBER_PATTERN[1:-1]})[{WHITESPACE}]*\z"

# Damage-amount suffixes and the factor each one stands for.
AMOUNT_SUFFIXES = {"K": 1e3, "M": 1e6, "B": 1e9}


def to_number(c: Column | str) -> Column:
    """Lenient number: the stripped text as a double when it is a signed
    decimal, else null. Suffixed amounts, ``.`` and ``n/a`` give null."""
    # Text that is no number never reaches the cast, which is slow to fail.
    return F.nullif(F.regexp_extract(_col(c), _PADDED_NUMBER, 1), F.lit("")).try_cast("double")


def amount_or_null(c: Column | str) -> Column:
    """:func:`parse_amount`, but null where the text holds no amount."""
    text = F.upper(strip(_col(c)))
    last = F.substring(text, -1, 1)
    factor = F.coalesce(
        *[F.when(last == s, F.lit(v)) for s, v in AMOUNT_SUFFIXES.items()], F.lit(None).cast("double")
    )
    body = F.when(factor.isNotNull(), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return to_number(body) * F.coalesce(factor, F.lit(1.0))


def parse_amount(c: Column | str) -> Column:
    """Damage text such as ``1.5M`` or `` 2.5k `` in US dollars.

    The text is stripped and upper-cased; one final K, M or B multiplies the
    rest by a thousand, a million or a billion. Missing, empty, ``.`` and junk
    give 0.0, never null.
    """
    return F.coalesce(amount_or_null(c), F.lit(0.0))


def prefer_non_null(primary: Column | str, fallback: Column | str) -> Column:
    """The primary value unless it is null; 0 and negatives are real values."""
    return F.coalesce(_col(primary), _col(fallback))


def prefer_non_zero(primary: Column | str, fallback: Column | str) -> Column:
    """The primary value unless null or 0, then the fallback, then 0.0."""
    p = _col(primary)
    return F.coalesce(F.when(p != 0, p), _col(fallback), F.lit(0.0))


# Money is summed as a decimal with six places, so a total does not depend on
# the order rows are added in (and so not on partitioning). Amounts that such a
# decimal can't hold, huge ones and tiny fractions, are summed apart as doubles.
MONEY = "decimal(38,6)"
LARGEST_DECIMAL_AMOUNT = 1e15


def money_sum(c: Column | str) -> Column:
    """Sum of a dollar column in two parts, which :func:`dollars` adds up."""
    value = _col(c)
    exact = F.when(F.abs(value) < LARGEST_DECIMAL_AMOUNT, value.try_cast(MONEY))
    fits = F.coalesce(F.abs(exact.cast("double") - value) <= F.abs(value) * 1e-12, F.lit(False))
    return F.struct(F.sum(F.when(fits, exact)).alias("exact"), F.sum(F.when(~fits, value)).alias("rest"))


def money_total(c: str) -> Column:
    """Sum of a column of sums that :func:`money_sum` made."""
    return F.struct(F.sum(f"{c}.exact").alias("exact"), F.sum(f"{c}.rest").alias("rest"))


def dollars(total: Column) -> Column:
    """The two parts of a sum as one double; 0 where nothing was summed."""
    return F.coalesce(total["exact"].cast("double"), F.lit(0.0)) + F.coalesce(total["rest"], F.lit(0.0))
