"""Money parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnLike, _col, trim_text

# Stored money type. Amounts that it can't hold (from 10^29) become NULL instead of stopping a job.
MONEY = "decimal(38,9)"
# Amounts that can be multiplied by any count below 10^13 without losing decimals.
MONEY_NARROW = "decimal(24,9)"


def to_decimal(c: ColumnLike, dtype: str = MONEY) -> Column:
    """Safe cast to a decimal: NULL instead of an error on bad input."""
    return _col(c).try_cast(dtype)


def parse_money(c: ColumnLike, token: str = "IDR") -> Column:
    """Remove the currency ``token`` (exact case) and thousands commas, trim and read as decimal.

    ``IDR 220,000`` gives 220000; a text that is still not a number (``Rp 220.000``) gives NULL.
    """
    stripped = F.replace(F.replace(_col(c).cast("string"), F.lit(token), F.lit("")), F.lit(","), F.lit(""))
    return to_decimal(trim_text(stripped))


def times_quantity(price: ColumnLike, quantity: ColumnLike) -> Column:
    """``price * quantity`` as money; of amounts from about 10^15 Spark keeps six decimals only."""
    usual = _col(price).try_cast(MONEY_NARROW) * _col(quantity).try_cast("decimal(13,0)")
    large = F.try_multiply(_col(price).try_cast(MONEY), _col(quantity).cast("decimal(19,0)"))
    return F.coalesce(usual.cast(MONEY), large.try_cast(MONEY))


def divide_money(amount: ColumnLike, quantity: ColumnLike) -> Column:
    """``amount / quantity`` rounded half-up to nine decimals; NULL when quantity is 0 or NULL."""
    return F.try_divide(_col(amount).try_cast(MONEY), _col(quantity).cast("decimal(19,0)")).try_cast(MONEY)


def money_sum(c: ColumnLike) -> Column:
    """Exact sum of amounts; NULL if all are NULL, or if the money type can't hold the sum."""
    return F.try_sum(_col(c).try_cast(MONEY))


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rounded_percentage(part: ColumnLike, whole: ColumnLike, digits: int = 1) -> Column:
    """``round(100 * part / whole, digits)`` with halves away from zero, computed in decimal."""
    pct = F.try_divide(_col(part).cast("decimal(20,0)") * F.lit(100), _col(whole).cast("decimal(20,0)"))
    return F.round(pct, digits).cast("double")
