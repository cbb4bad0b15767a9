"""Stored tables made of parts, of which only new and changed ones are computed again."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir
from starmart.sources.tables import latest_run, new_run, publish_table, table_path

ROWS, PARTS = "rows", "parts"


def digest(columns: Sequence[str]) -> Column:
    """A text for a group's rows that doesn't depend on their order."""
    row = F.struct(*columns)
    return F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(row))), F.hex(F.sum(F.xxhash64(F.lit(1), row).bitwiseAND((1 << 30) - 1))))


def of_parts(rows: DataFrame, parts: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows that agree with one of ``parts`` in ``columns``, or with none (``left_anti``); NULL is a
    value of its own."""
    named = parts.select(*[F.col(c).alias(f"__part_{c}") for c in columns])
    match = F.lit(True)
    for c in columns:
        match = match & F.col(c).eqNullSafe(F.col(f"__part_{c}"))
    return rows.join(named, match, how)


def updated(root: str, current: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table under ``root``, brought up to date.

    ``current`` names the parts that there should be, by some columns and a ``digest`` of what each is
    computed from. ``compute`` gets those that are new or changed and returns their rows, with the
    columns that name the part. Parts no longer named disappear. The list of parts is written last,
    as a whole, so a run that stops changes nothing.
    """
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    part = [c for c in current.columns if c != "digest"]
    current = current.checkpoint()
    newest = latest_run(spark, table_path(root, PARTS))
    known = spark.read.parquet(newest) if newest else None
    kept = known and of_parts(known, current, [*part, "digest"])
    changed = of_parts(current, known, [*part, "digest"], "left_anti").checkpoint() if newest else current
    load = new_run()
    if not newest or not changed.isEmpty():
        compute(changed.drop("digest")).write.parquet(table_path(table_path(root, ROWS), f"load={load}"))
    if not newest or not changed.isEmpty() or kept.count() < known.count():
        added = changed.withColumn("load", F.lit(load))
        known = publish_table(kept.unionByName(added) if newest else added, root, PARTS)
    rows = spark.read.parquet(table_path(root, ROWS))
    return of_parts(rows, known, [*part, "load"]).drop("load")
