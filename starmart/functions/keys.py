"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnLike, _col

# Stand-in hashed for a NULL input, so that NULL still gets a stable key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnLike) -> Column:
    """Lower-case hex MD5 of the inputs as text joined by ``-``, NULL replaced by a sentinel.

    A date hashes its ISO text and a long its decimal digits, so keys are stable across
    engines and runs.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def literal_key(value: str) -> Column:
    """Surrogate key of a constant, e.g. the ``GUEST`` or ``Unknown`` member."""
    return surrogate_key(F.lit(value))
