"""Dimensional-modelling operators: calendars, members, key lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key

# Stand-in join keys for NULL natural keys (the join also requires a non-NULL key, so they
# never match).
NULL_KEY_PREFIX = "\u0000null-"
NULL_SPREAD = 1024


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in parallel."""
    d0 = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - d0).days + 1
    return spark.range(0, days).select(F.date_add(F.lit(d0), F.col("id").cast("int")).alias(name))


def date_parts(d: Column) -> list[Column]:
    """Year, month, day and quarter of a date, as longs."""
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.quarter(d).cast("long").alias("quarter"),
    ]


def date_labels(d: Column) -> list[Column]:
    """Full day name, full month name and ``yyyy-MM``."""
    return [
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]


def weekend_flag(d: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(d).isin(1, 7)


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Calendar with parts and labels; ``date_key`` hashes the ISO date text."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        surrogate_key(d).alias("date_key"), d, *date_parts(d), *date_labels(d), weekend_flag(d).alias("is_weekend"),
    )


def with_audit_columns(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Append ``created_at`` and ``updated_at``, both the build time of the run."""
    ts = F.lit(run_ts).cast("timestamp")
    return df.withColumns({"created_at": ts, "updated_at": ts})


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def distinct_members(dfs: Sequence[DataFrame], column: str) -> DataFrame:
    """Distinct values of ``column`` across several DataFrames (one shuffle, partial
    aggregation on each input)."""
    parts = [d.select(column) for d in dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def append_member(dim: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Append one literal row; columns not given are NULL, typed as in ``dim``."""
    spark = dim.sparkSession
    lit_cols = [
        (F.lit(row[f.name]) if f.name in row else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ]
    return dim.unionByName(spark.range(1).select(*lit_cols))


def role_playing_dates(fact: DataFrame, dim_date: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Resolve several date columns (``{date column: key column}``) against one calendar,
    which is broadcast (its size is fixed by its date range); no fallback, so a date outside
    the calendar keeps a NULL key."""
    for date_col, key_col in roles.items():
        fact = lookup_key(fact, dim_date, date_col, "date_day", "date_key", key_col, broadcast=True)
    return fact


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to dimensions on surrogate keys ``[(dim, key column)]``; facts with
    an unresolved key drop out."""
    for dim, key in dims:
        fact = fact.join(dim, key)
    return fact


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key_col: str,
    out_col: str,
    fallback: Column | None = None,
    broadcast: bool = False,
    spread: str | None = None,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact_col = dim_col`` and add the dimension's
    surrogate key as ``out_col``; a miss (NULL never matches) gets ``fallback``.

    ``dim`` must hold each natural key at most once. Pass ``broadcast=True`` only for a
    dimension whose size is bounded by construction (such as the calendar); otherwise the
    optimizer decides from table statistics and adaptive execution re-plans from runtime
    sizes, splitting skewed keys. For a text key into a dimension that grows with the data, name
    as ``spread`` a column of ``fact`` with many values: it deals out the rows without a key.
    """
    # Saying that keys are unique lets the optimizer leave the join out where out_col isn't used.
    lk = dim.select(F.col(dim_col).alias("__lk_natural"), F.col(key_col).alias(out_col)).dropDuplicates(["__lk_natural"])
    if broadcast:
        lk = F.broadcast(lk)
    if spread:
        # NULL never matches, but in a shuffled join all NULL keys would land on one
        # reducer. Give them distinct, never-matching keys spread over NULL_SPREAD values.
        # A flag tells them apart, so that the key itself isn't shuffled twice.
        stand_in = F.concat(F.lit(NULL_KEY_PREFIX), F.pmod(F.xxhash64(spread), F.lit(NULL_SPREAD)).cast("string"))
        probed = fact.withColumns({"__lk_given": F.col(fact_col).isNotNull(), "__lk_probe": F.coalesce(F.col(fact_col), stand_in)})
        cond = (probed["__lk_probe"] == lk["__lk_natural"]) & probed["__lk_given"]
        joined = probed.join(lk, cond, "left").drop("__lk_given", "__lk_probe", "__lk_natural")
    else:
        joined = fact.join(lk, fact[fact_col] == lk["__lk_natural"], "left").drop("__lk_natural")
    if fallback is not None:
        joined = joined.withColumn(out_col, F.coalesce(F.col(out_col), fallback))
    return joined
