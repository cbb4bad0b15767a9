"""The fact tables' data checks, kept per day of data.

For each day it is stored how often every value of a checked column occurs. That is enough for all
three kinds of check, also when dimensions gain or lose members, so only the rows of new and changed
days are read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE
from starmart.plans.build import CHECKS
from starmart.plans.marts import FACTS
from starmart.sources.parts import digest, of_parts, updated

DAY_KEY = {"fact_bookings": "booking_created_date_key", "fact_pos_transactions": "date_key", "fact_marketing_daily": "date_key"}
FACT_CHECKS = [c for c in CHECKS if c.table in FACTS]
COLUMNS = sorted({(c.table, c.column) for c in FACT_CHECKS})
UNIQUE_COLUMNS = {(c.table, c.column) for c in FACT_CHECKS if c.kind == UNIQUE}


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def packed(key: str) -> Column:
    """A surrogate key, which is hex text, in half the bytes."""
    return F.unhex(key)


def daily_values(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """``table_name, column_name, data_day, value, n`` for the checked columns of the facts, stored
    under ``root``; ``value`` is a packed key, which may have several rows a day."""
    calendar = F.broadcast(tables["dim_date"].select(F.col("date_key").alias("day_key"), F.col("date_day").alias("data_day")))
    part = ["table_name", "column_name", "data_day"]
    columns = []
    for fact, column in COLUMNS:
        keys = tables[fact].select(F.col(DAY_KEY[fact]).alias("of_day"), packed(column).alias("value"))
        columns.append(keys.join(calendar, F.col("of_day") == F.col("day_key"), "left").select(
            F.lit(fact).alias("table_name"), F.lit(column).alias("column_name"), "data_day", "value"))
    days = _union([own.groupBy(*part).agg(digest(["value"]).alias("digest")) for own in columns])

    def count(changed: DataFrame) -> DataFrame:
        # one row a column and day
        new = [of_parts(own, F.broadcast(changed), part) for own in columns]
        # values that should be unique are hardly fewer when counted
        return _union([own.withColumn("n", F.lit(1).cast("long")) if (fact, column) in UNIQUE_COLUMNS
                       else own.groupBy(*part, "value").agg(F.count("*").alias("n"))
                       for own, (fact, column) in zip(new, COLUMNS)])

    return updated(root, days, count)


def quality_history(values: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, check_type, data_day, new_rows, failures``: how every check on the
    facts stands after each day. NULL, for rows without a day, comes first."""
    column = ["table_name", "column_name"]
    missing, given = values.where("value is null"), values.where("value is not null")
    failures = [missing.select(*column, F.lit(NOT_NULL).alias("check_type"), "data_day", F.col("n").alias("failures"))]

    # a value fails a unique check on the day when it occurs for the second time
    unique = given.where(F.struct(*column).isin(*[F.struct(F.lit(t), F.lit(c)) for t, c in UNIQUE_COLUMNS]))
    seen = unique.groupBy(*column, "value").agg(F.sort_array(F.collect_list(F.struct("data_day", "n"))).alias("days"))
    second = F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]).otherwise(F.get("days", F.lit(1)))
    failures.append(seen.select(*column, F.lit(UNIQUE).alias("check_type"), second.alias("second")).where(F.col("second").isNotNull()).select(
        *column, "check_type", "second.data_day", F.lit(1).cast("long").alias("failures")))

    for check in FACT_CHECKS:
        if check.kind == RELATIONSHIPS:
            members = tables[check.parent_table].select(packed(check.parent_column).alias("value"))
            orphans = given.where((F.col("table_name") == check.table) & (F.col("column_name") == check.column)).join(members, "value", "left_anti")
            failures.append(orphans.select(*column, F.lit(RELATIONSHIPS).alias("check_type"), "data_day", F.col("n").alias("failures")))

    kinds = F.create_map(*[x for key in {(c.table, c.column) for c in FACT_CHECKS} for x in (
        F.lit(".".join(key)), F.array(*[F.lit(c.kind) for c in FACT_CHECKS if (c.table, c.column) == key]))])
    days = values.groupBy(*column, "data_day").agg(F.sum("n").alias("new_rows")).select(
        *column, F.explode(kinds[F.concat_ws(".", *column)]).alias("check_type"), "data_day", "new_rows", F.lit(0).cast("long").alias("failures"))
    key = [*column, "check_type"]
    rows = _union([days, *[f.groupBy(*key, "data_day").agg(F.sum("failures").alias("failures")).withColumn("new_rows", F.lit(0).cast("long")) for f in failures]])
    so_far = Window.partitionBy(*key).orderBy("data_day").rowsBetween(Window.unboundedPreceding, 0)
    # failures are on days that have rows of the table
    return rows.groupBy(*key, "data_day").agg(F.sum("new_rows").alias("new_rows"), F.sum("failures").alias("failures")).select(
        *key, "data_day", "new_rows", F.sum("failures").over(so_far).alias("failures"))
