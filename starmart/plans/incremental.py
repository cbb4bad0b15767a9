"""Incremental loads: append bookings past a stored high-water mark, and merge the booking
change log into the bookings fact.

Both are written so that a rerun, or a restart after a failure, gives the same stored state.
Loaded bookings are partitioned by creation day and the mark is stored only after its rows, so
a restart replaces the days past the mark instead of adding their rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart.functions.dates import parse_iso_date, repair_end_date
from starmart.functions.text import trim_text
from starmart.plans.staging import booking_status, net_revenue
from starmart.sources.tables import latest_run, mark_complete, new_run, publish_table, table_path

UNSET = object()
# Made in the folder of a stored table once its first load is whole.
LOADED = "_loaded"


def read_mark(spark: SparkSession, state_root: str) -> dt.date | None:
    """The stored high-water mark, or None when nothing was loaded yet."""
    load = latest_run(spark, state_root, LOADED)
    return _mark_of(spark, load) if load else None


def _mark_of(spark: SparkSession, load: str) -> dt.date | None:
    return spark.read.parquet(latest_run(spark, table_path(load, "mark"))).first()["mark"]


def stored_bookings(spark: SparkSession, state_root: str) -> DataFrame:
    """Every booking loaded up to the stored mark, with its ``created_day``."""
    load = latest_run(spark, state_root, LOADED)
    return spark.read.parquet(table_path(load, "raw_bookings")).where(F.col("created_day") <= F.lit(_mark_of(spark, load)))


def ingest_new_bookings(spark: SparkSession, raw_bookings: DataFrame, state_root: str, mark=UNSET) -> DataFrame:
    """Append raw bookings created strictly after the high-water mark, then advance it.

    ``mark`` defaults to the stored mark; pass ``None`` to load everything (a first load, which
    starts a new stored table and leaves the old one to its readers). Rows whose created_at does
    not read as a date are added to the quarantine, never loaded. Exact repeats collapse to one
    row. Returns the rows loaded by this run.
    """
    load = latest_run(spark, state_root, LOADED) if mark is not None else None
    before = _mark_of(spark, load) if load else None
    if mark is UNSET:
        mark = before
    # Only a table that has rows needs its days replaced one by one.
    replace = "dynamic" if load else "static"
    load = load or table_path(state_root, new_run())
    tagged = raw_bookings.withColumn("created_day", parse_iso_date("created_at"))

    unreadable = tagged.where(F.col("created_day").isNull()).drop("created_day")
    earlier = latest_run(spark, table_path(load, "quarantine"))
    if earlier:
        unreadable = unreadable.unionByName(spark.read.schema(raw_bookings.schema).parquet(earlier))
    publish_table(unreadable.distinct(), load, "quarantine")

    is_new = F.col("created_day").isNotNull() if mark is None else F.col("created_day") > F.lit(mark)
    rows = table_path(load, "raw_bookings")
    # Few files a day, however many tasks there are; large days are split.
    by_day = tagged.where(is_new).distinct().hint("rebalance", F.col("created_day"))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy("created_day").parquet(rows)
    schema = StructType([*raw_bookings.schema.fields, StructField("created_day", DateType())])
    loaded = spark.read.schema(schema).parquet(rows).where(is_new)
    newest = loaded.agg(F.max("created_day")).first()[0]
    marks = [d for d in (before, newest) if d is not None]
    publish_table(spark.createDataFrame([(max(marks, default=None),)], "mark date").coalesce(1), load, "mark")
    mark_complete(spark, load, LOADED)
    return loaded.drop("created_day")


def all_changes(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """``updates`` and the changes of earlier logs, stored as ``booking_changes`` under ``root``.
    A change that ``updates`` holds again counts as it stands there."""
    earlier = latest_run(spark, table_path(root, "booking_changes"))
    if earlier:
        # subtract also finds repeated rows that have no change_id
        other = spark.read.parquet(earlier).subtract(updates).join(updates.select("change_id"), "change_id", "left_anti")
        updates = updates.unionByName(other)
    return publish_table(updates, root, "booking_changes")


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per booking (trimmed id), the last non-NULL value of each field in (updated_at,
    change_id) order, and the id of the last change."""
    order = F.struct("updated_at", "change_id")

    def last_value(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    return updates.withColumn("booking_id", trim_text("BookingID")).groupBy("booking_id").agg(
        last_value("booking_status").alias("new_status"),
        last_value("check_out_date").alias("new_check_out"),
        last_value("TotalRevenue_IDR").alias("new_total"),
        F.max_by("change_id", order).alias("last_change_id"),
    )


def merge_booking_changes(fact_bookings: DataFrame, dim_date: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the change log to the bookings fact; returns (merged fact, rejected changes).

    The merged fact keeps every fact column and adds ``last_change_id``. Each field keeps
    the value of its latest non-NULL change, so replaying changes already applied, or the
    log in pieces, gives the same result. Net revenue and the check-out key follow the new
    values. Changes whose booking is not in the fact are returned as rejects.
    """
    changes = latest_changes(updates)
    calendar = F.broadcast(dim_date.select("date_key", "date_day"))
    fact = fact_bookings.join(
        calendar.select(F.col("date_key").alias("check_in_date_key"), F.col("date_day").alias("__check_in")),
        "check_in_date_key", "left",
    )
    merged = fact.join(changes, "booking_id", "left")
    new_out = repair_end_date(F.col("__check_in"), parse_iso_date("new_check_out"), F.col("nights"))
    merged = merged.withColumn("__new_out", F.when(F.col("new_check_out").isNotNull(), new_out))
    keyed = merged.join(
        calendar.select(F.col("date_day").alias("__new_out"), F.col("date_key").alias("__new_key")), "__new_out", "left"
    )
    gross = F.coalesce(F.col("new_total"), F.col("gross_revenue_idr"))
    replaced = {
        "booking_status": F.when(F.col("new_status").isNotNull(), booking_status("new_status")).otherwise(F.col("booking_status")),
        "check_out_date_key": F.when(F.col("new_check_out").isNotNull(), F.col("__new_key")).otherwise(F.col("check_out_date_key")),
        "gross_revenue_idr": gross,
        "net_revenue_idr": F.when(F.col("new_total").isNotNull(), net_revenue(gross, F.col("discount_pct"))).otherwise(F.col("net_revenue_idr")),
    }
    if "last_change_id" in fact_bookings.columns:
        # Merging onto an already merged fact keeps the last change applied earlier.
        replaced["last_change_id"] = F.coalesce(changes["last_change_id"], fact_bookings["last_change_id"])
        cols = fact_bookings.columns
    else:
        cols = fact_bookings.columns + ["last_change_id"]
    result = keyed.select(*[replaced.get(c, F.col(c)).alias(c) for c in cols])
    rejects = updates.withColumn("__id", trim_text("BookingID")).join(
        fact_bookings.select(F.col("booking_id").alias("__id")), "__id", "left_anti"
    ).drop("__id")
    return result, rejects
