"""Ranked deduplication: keep one whole row per key.

The operators use ``row_number() = 1`` over a window. Spark plans this as a
``WindowGroupLimit`` that already keeps only the best row per key inside each map task,
before the shuffle, so a key holding a large share of all rows (for example all rows with
a NULL id) is cut down to one row per input split before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_order(df: DataFrame, ranking: Sequence[Column | str], exclude: Sequence[str] = ()) -> list[Column]:
    """``ranking`` followed by every other column ascending, so that ties have one winner."""
    rest = [F.col(c).asc() for c in df.columns if c not in exclude]
    return list(ranking) + rest


def keep_first(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str], exclude: Sequence[str] = ()) -> DataFrame:
    """Keep, per ``keys`` (NULL is one group), the first row by ``ranking``; remaining
    columns ascending break ties. Fields are never merged across rows."""
    w = Window.partitionBy(*keys).orderBy(*total_order(df, ranking, exclude))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def keep_first_by_id(df: DataFrame, key: str, ranking: Sequence[Column | str]) -> DataFrame:
    """``keep_first`` for large tables with a text id that few rows share, unless it is missing.

    To drop rows before the shuffle, every input split must be sorted whole, which spills large
    splits to disk for hardly any row. Only rows with a NULL or blank id are cut down that way here;
    the others are sorted once, after the shuffle."""
    missing = F.coalesce(F.btrim(key), F.lit("")) == ""
    few = keep_first(df.where(missing), [key], ranking)
    return keep_first(df.where(~missing).unionByName(few).repartition(key), [key], ranking)


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key (NULL last)."""
    return keep_first(df, keys, [F.col(order_col).desc_nulls_last()])


def dedupe_best_record(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column]) -> DataFrame:
    """Keep the best whole row per key under a multi-part ranking."""
    return keep_first(df, keys, ranking)
