"""Interval operators: overlap pairs, spreading intervals over days, and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_pairs(df: DataFrame, group: Sequence[str], id_col: str, start: str, end: str,
                  bucket_days: int = 7, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows of one group with different ids whose half-open ``[start, end)`` date
    intervals overlap: group columns, ``id_a < id_b``, ``overlap_days``, and both rows' columns
    ``carry`` as ``<name>_a`` and ``<name>_b``.

    Instead of pairing every row of a group with every other (quadratic in a large group),
    each interval is listed under the fixed-width time buckets it touches and rows meet only
    within a shared bucket. A pair is kept in exactly one bucket, the one holding the start
    of the overlap, so no duplicates arise.
    """
    epoch = F.lit("1970-01-01").cast("date")
    b0 = F.floor(F.datediff(F.col(start), epoch) / bucket_days)
    b1 = F.floor(F.datediff(F.date_sub(F.col(end), 1), epoch) / bucket_days)
    listed = df.select(*group, id_col, start, end, *carry, F.explode(F.sequence(b0, b1)).alias("__bucket"))
    a = listed.select(*group, "__bucket", F.col(id_col).alias("__id_a"), F.col(start).alias("__s_a"), F.col(end).alias("__e_a"), *[F.col(c).alias(f"{c}_a") for c in carry])
    b = listed.select(*group, "__bucket", F.col(id_col).alias("__id_b"), F.col(start).alias("__s_b"), F.col(end).alias("__e_b"), *[F.col(c).alias(f"{c}_b") for c in carry])
    joined = a.join(b, [*group, "__bucket"]).where(
        (F.col("__id_a") < F.col("__id_b")) & (F.col("__s_a") < F.col("__e_b")) & (F.col("__s_b") < F.col("__e_a"))
    )
    overlap_start = F.greatest("__s_a", "__s_b")
    kept = joined.where(F.floor(F.datediff(overlap_start, epoch) / bucket_days) == F.col("__bucket"))
    return kept.select(
        *group,
        F.col("__id_a").alias("id_a"),
        F.col("__id_b").alias("id_b"),
        F.datediff(F.least("__e_a", "__e_b"), overlap_start).alias("overlap_days"),
        *[f"{c}_{side}" for c in carry for side in "ab"],
    )


def spread_over_days(df: DataFrame, start: str, end: str, out: str = "day") -> DataFrame:
    """One row per day of the half-open interval ``[start, end)`` (rows with end <= start
    produce nothing)."""
    return df.where(F.col(end) > F.col(start)).withColumn(
        out, F.explode(F.sequence(F.col(start), F.date_sub(F.col(end), 1)))
    )


def dense_asof_table(rates: DataFrame, key: str, date: str, value: str, until: F.Column | None = None) -> DataFrame:
    """Turn a sparse dated table (key, date, value) into one row per key and day from its
    first date to ``until`` (default: its last date), carrying the latest value forward.

    The result has size keys x days, bounded by the calendar span, so an as-of lookup
    becomes a plain equi-join on (key, day).
    """
    bounds = rates.groupBy(key).agg(F.min(date).alias("__first"), F.max(date).alias("__last"))
    stop = F.greatest(F.col("__last"), until) if until is not None else F.col("__last")
    days = bounds.select(key, F.explode(F.sequence(F.col("__first"), stop)).alias("__day"))
    points = rates.select(key, F.col(date).alias("__day"), F.col(date).alias("__rate_date"), F.col(value).alias("__value")).dropDuplicates([key, "__day"])
    joined = days.join(points, [key, "__day"], "left")
    w = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        key,
        F.col("__day").alias("day"),
        F.last("__rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("__value", ignorenulls=True).over(w).alias("value"),
    )
