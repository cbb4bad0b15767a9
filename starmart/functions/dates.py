"""Date parsing and calendar expressions.

Parsing is strict: a text is read only when it has exactly the expected shape and names a
real day; anything else gives NULL rather than an error or a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnLike, _col, trim_text

ISO_DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def parse_iso_date(c: ColumnLike) -> Column:
    """Read ``yyyy-M-d`` text (4-digit year, 1-2 digit month and day) as a date.

    The text is not trimmed; other shapes, time suffixes and impossible days give NULL.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def parse_by_shape(c: ColumnLike, shapes: Sequence[tuple[str, str]]) -> Column:
    """Read trimmed text with the date pattern of the first shape (regex) it matches.

    ``shapes`` is a list of ``(regex, spark_datetime_pattern)``. The pattern is chosen by
    shape alone: an unknown shape or an impossible date gives NULL, and no second
    pattern is tried.
    """
    text = trim_text(c)
    expr = None
    for shape, pattern in shapes:
        branch_cond, branch_val = text.rlike(shape), F.try_to_date(text, pattern)
        expr = F.when(branch_cond, branch_val) if expr is None else expr.when(branch_cond, branch_val)
    return expr


def repair_end_date(start: ColumnLike, end: ColumnLike, days: ColumnLike) -> Column:
    """If ``end`` is before ``start`` return ``start + days`` (NULL when days is NULL), else ``end``."""
    start, end, days = _col(start), _col(end), _col(days)
    return F.when(end < start, F.date_add(start, days.try_cast("int"))).otherwise(end)


def year_month(c: ColumnLike) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(c), "yyyy-MM")
