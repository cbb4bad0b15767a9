"""Declarative data checks: not-null, unique and relationship.

A check passes when it finds no violating rows. ``violations_*`` return the violating rows
themselves; ``check_counts`` evaluates a whole list of checks as one Spark job that returns
one small row per check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    parent_table: str | None = None
    parent_column: str | None = None

    @property
    def parent(self) -> str | None:
        return f"{self.parent_table}.{self.parent_column}" if self.kind == RELATIONSHIPS else None


def violations_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def violations_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count as ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def violations_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def check_counts(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count of every check, as one DataFrame (evaluated by a single action).

    Checks are batched to keep the number of shuffles independent of the number of checks:
    not-null checks of a table share one aggregation pass over it; all unique checks are a
    single aggregation over the tagged union of the checked columns; relationship checks
    against the same parent column share one anti-join.
    """
    spark = tables[checks[0].table].sparkSession
    indexed = list(enumerate(checks))
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, c in indexed:
        if c.kind == NOT_NULL:
            by_table.setdefault(c.table, []).append((i, c))
    for table, group in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in group])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(i).alias("check_id"), F.col(f"c{i}").cast("long").alias("failures")) for i, _ in group
        ]))
        parts.append(agg.select(stacked.alias("r")).select("r.*"))
    unique = [(i, c) for i, c in indexed if c.kind == UNIQUE]
    if unique:
        values = _union([
            tables[c.table].where(F.col(c.column).isNotNull()).select(
                F.lit(i).alias("check_id"), F.col(c.column).cast("string").alias("value"))
            for i, c in unique
        ])
        dup = values.groupBy("check_id", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.groupBy("check_id").agg(F.count(F.lit(1)).alias("failures")))
    by_parent: dict[tuple[str, str], list[tuple[int, Check]]] = {}
    for i, c in indexed:
        if c.kind == RELATIONSHIPS:
            by_parent.setdefault((c.parent_table, c.parent_column), []).append((i, c))
    for (ptable, pcol), group in by_parent.items():
        children = _union([
            tables[c.table].where(F.col(c.column).isNotNull()).select(
                F.lit(i).alias("check_id"), F.col(c.column).cast("string").alias("__k"))
            for i, c in group
        ])
        # A key that many rows share is looked up once.
        children = children.groupBy("check_id", "__k").agg(F.count(F.lit(1)).alias("rows"))
        keys = tables[ptable].select(F.col(pcol).cast("string").alias("__k")).where(F.col("__k").isNotNull())
        orphans = children.join(keys, "__k", "left_anti")
        parts.append(orphans.groupBy("check_id").agg(F.sum("rows").alias("failures")))
    found = _union([p.select("check_id", F.col("failures").cast("long")) for p in parts])
    catalog = spark.createDataFrame(
        [(i, c.table, c.column, c.kind, c.parent) for i, c in indexed],
        "check_id int, table_name string, column_name string, check_type string, parent string",
    )
    out = catalog.join(F.broadcast(found.groupBy("check_id").agg(F.sum("failures").alias("failures"))), "check_id", "left")
    return out.select(
        "table_name", "column_name", "check_type", "parent",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0).orderBy("check_id")


def not_null_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check], row_id: Callable[[str], str]) -> DataFrame:
    """Every violating row of the not-null checks: table_name, column_name, row_id (text)."""
    parts = [
        violations_not_null(tables[c.table], c.column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(row_id(c.table)).cast("string").alias("row_id"),
        )
        for c in checks
        if c.kind == NOT_NULL
    ]
    return _union(parts)


def unique_violation_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every duplicated value of the unique checks: table_name, column_name, value, occurrences."""
    parts = [
        violations_unique(tables[c.table], c.column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("occurrences").cast("long"),
        )
        for c in checks
        if c.kind == UNIQUE
    ]
    return _union(parts)


def orphan_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check], row_key: Callable[[str], str]) -> DataFrame:
    """Every child row of the relationship checks without a parent: table_name,
    column_name, row_key, key_value."""
    parts = [
        violations_relationship(tables[c.table], c.column, tables[c.parent_table], c.parent_column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(row_key(c.table)).cast("string").alias("row_key"),
            F.col(c.column).cast("string").alias("key_value"),
        )
        for c in checks
        if c.kind == RELATIONSHIPS
    ]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
