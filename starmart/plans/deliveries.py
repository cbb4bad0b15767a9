"""From delivered CSV files to a published star schema.

Each manifest of delivered files has its own mart. A mart is written to a new folder and seen once
all of its tables are there, so readers find either the old one or the new one. While no file has
changed, the published mart stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY, money_sum
from starmart.plans import build
from starmart.plans.ingest import MANIFEST, load_files, raw_rows
from starmart.sources.tables import latest_run, mark_complete, materialize_view, new_run, read_table, table_path

MART = "mart"


def published_mart(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The eight tables of the newest mart built from deliveries under ``root``."""
    run = latest_run(spark, table_path(root, MART), build.PUBLISHED)
    return {name: read_table(spark, run, name) for name in build.MART_TABLES} if run else None


def deliver(feed_lines: DataFrame, root: str) -> DataFrame:
    """Load new and changed files, then bring the mart up to date with all files loaded so far.
    Returns the status and row count of every delivered file.

    The staged feeds are offered as views (``stg_bookings`` and so on) without a stored copy.
    """
    spark = feed_lines.sparkSession
    report = load_files(feed_lines, root)
    staged = {name: materialize_view(rows, name) for name, rows in build.stage_all(raw_rows(spark, root)).items()}
    version = os.path.basename(latest_run(spark, table_path(root, MANIFEST)))
    newest = latest_run(spark, table_path(root, MART), build.PUBLISHED)
    if newest and os.path.basename(newest).startswith(version):
        return report
    # names sort by manifest first, so a slow build never hides the mart of a later manifest
    run = table_path(table_path(root, MART), f"{version}-{new_run()}")
    for rows in staged.values():
        rows.persist()  # several tables are built from each feed
    try:
        build.build_mart(spark, {}, run, staged=staged)
    finally:
        for rows in staged.values():
            rows.unpersist()
    mark_complete(spark, run, build.PUBLISHED)
    return report


def hotel_summary(mart: dict[str, DataFrame]) -> DataFrame:
    """Bookings, point-of-sale lines and ad rows of each hotel, with their amounts."""

    def per_hotel(fact: str, amount: str, rows: str, total: str) -> DataFrame:
        return mart[fact].groupBy("hotel_key").agg(F.count("*").alias(rows), money_sum(amount).alias(total))

    zero = F.lit(0).cast(MONEY)
    return (
        mart["dim_hotel"].select("hotel_key", "hotel_name")
        .join(per_hotel("fact_bookings", "net_revenue_idr", "bookings", "net_revenue"), "hotel_key", "left")
        .join(per_hotel("fact_pos_transactions", "total_amount", "pos_lines", "pos_revenue"), "hotel_key", "left")
        .join(per_hotel("fact_marketing_daily", "spend_idr", "ad_rows", "ad_spend"), "hotel_key", "left")
        .select(
            "hotel_name",
            F.coalesce("bookings", F.lit(0)).alias("bookings"), F.coalesce("net_revenue", zero).cast("double").alias("net_revenue"),
            F.coalesce("pos_lines", F.lit(0)).alias("pos_lines"), F.coalesce("pos_revenue", zero).alias("pos_revenue"),
            F.coalesce("ad_rows", F.lit(0)).alias("ad_rows"), F.coalesce("ad_spend", zero).alias("ad_spend"),
        )
    )
