"""Dimensions and facts of the hotel star schema.

Each builder is a pure ``DataFrame`` function; ``run_ts`` is the build time written to the
audit columns, passed in so a whole run shares one value and tests are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import literal_key, surrogate_key
from starmart.functions.numbers import MONEY
from starmart.operators.dedupe import keep_first
from starmart.operators.dimensional import (
    append_member,
    calendar,
    distinct_members,
    lookup_key,
    role_playing_dates,
    with_audit_columns,
    with_constants,
)
from starmart.plans import vocabulary as V

DIMENSIONS = ["dim_customer", "dim_hotel", "dim_date", "dim_product", "dim_campaign"]
FACTS = ["fact_bookings", "fact_pos_transactions", "fact_marketing_daily"]


def completeness(*cols: str):
    """Number of non-NULL values among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def profile_ranking() -> list[Column]:
    """Best profile first: a valid email, then the most complete one (phone, city, tier), then the
    latest joined_date, then the smallest email."""
    return [
        F.col("is_email_valid").desc(),
        completeness("phone", "city", "loyalty_tier").desc(),
        F.col("joined_date").desc_nulls_last(),
        F.col("email").asc_nulls_first(),
    ]


def best_customer_profiles(stg_customers: DataFrame) -> DataFrame:
    """One whole staged row per customer_id, the best by ``profile_ranking``."""
    return keep_first(stg_customers, ["customer_id"], profile_ranking())


def dim_customer(stg_customers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    best = best_customer_profiles(stg_customers).select(
        "customer_id", "full_name", "email", "phone", "city", "nationality",
        F.coalesce(F.col("loyalty_tier"), F.lit(V.DEFAULT_TIER)).alias("loyalty_tier"),
        "joined_date",
    )
    with_guest = append_member(
        best,
        {"customer_id": V.GUEST_ID, "full_name": "Guest", "loyalty_tier": V.DEFAULT_TIER,
         "joined_date": dt.date(2024, 1, 1)},
    )
    keyed = with_guest.select(surrogate_key("customer_id").alias("customer_key"), "*")
    return with_audit_columns(keyed, run_ts)


def dim_hotel(stg_bookings: DataFrame, stg_pos: DataFrame, stg_marketing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    members = distinct_members(
        [
            stg_bookings.where(F.col("hotel_name").isNotNull()),
            stg_pos.where(F.col("hotel_name").isNotNull() & (F.col("hotel_name") != V.UNKNOWN_MEMBER)),
            stg_marketing.where(F.col("hotel_name").isNotNull()),
        ],
        "hotel_name",
    )
    keyed = members.select(surrogate_key("hotel_name").alias("hotel_key"), "hotel_name")
    return with_audit_columns(with_constants(keyed, {"location": V.HOTEL_LOCATION, "country": V.HOTEL_COUNTRY}), run_ts)


def dim_date(spark: SparkSession, run_ts: dt.datetime, start: str = V.CALENDAR_START, end: str = V.CALENDAR_END) -> DataFrame:
    return with_audit_columns(calendar(spark, start, end), run_ts)


def dim_product(stg_pos: DataFrame, run_ts: dt.datetime) -> DataFrame:
    summary = stg_pos.groupBy(F.col("item_name").alias("product_name")).agg(
        F.max("category").alias("category"),
        F.try_avg("unit_price").alias("avg_price"),
    )
    keyed = summary.select(
        surrogate_key("product_name").alias("product_key"),
        "product_name",
        "category",
        F.coalesce(F.col("avg_price").cast(MONEY), F.lit(0).cast(MONEY)).alias("unit_price_default"),
    )
    return with_audit_columns(keyed, run_ts)


def dim_campaign(stg_marketing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    names = stg_marketing.select("campaign_name").distinct()
    return with_audit_columns(names.select(surrogate_key("campaign_name").alias("campaign_key"), "campaign_name"), run_ts)


def _customer_lookup(dim_customer_df: DataFrame) -> DataFrame:
    # The guest member is the fallback of every miss, so leaving it out of the lookup side
    # keeps one row per natural key even if a feed also uses the id GUEST.
    return dim_customer_df.where(F.col("customer_id") != V.GUEST_ID)


def fact_bookings(stg_bookings: DataFrame, dim_customer_df: DataFrame, dim_hotel_df: DataFrame,
                  dim_date_df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    # The customers' join may shuffle the rows, so they get their other keys after it.
    f = lookup_key(stg_bookings, _customer_lookup(dim_customer_df), "customer_id", "customer_id", "customer_key",
                   "customer_key", literal_key(V.GUEST_ID), spread="booking_id")
    f = lookup_key(f, dim_hotel_df, "hotel_name", "hotel_name", "hotel_key", "hotel_key", literal_key(V.UNKNOWN_MEMBER))
    f = role_playing_dates(f, dim_date_df, {
        "check_in_date": "check_in_date_key",
        "check_out_date": "check_out_date_key",
        "booking_created_at": "booking_created_date_key",
    })
    out = f.select(
        surrogate_key("booking_id").alias("booking_key"), "booking_id", "customer_key", "hotel_key", "check_in_date_key", "check_out_date_key",
        "booking_created_date_key", "room_type", "nights", "booking_status", "channel", "booking_source",
        "rate_per_night", "currency", "discount_pct", "is_loyalty_member", "gross_revenue_idr", "net_revenue_idr",
    )
    return with_audit_columns(out, run_ts)


def fact_pos_transactions(stg_pos: DataFrame, dim_date_df: DataFrame, dim_customer_df: DataFrame,
                          dim_hotel_df: DataFrame, dim_product_df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    unknown = literal_key(V.UNKNOWN_MEMBER)
    # The customers' join may shuffle the rows, so they get their other keys after it.
    f = lookup_key(stg_pos, _customer_lookup(dim_customer_df), "customer_id", "customer_id", "customer_key",
                   "customer_key", literal_key(V.GUEST_ID), spread="pos_transaction_id")
    f = lookup_key(f, dim_date_df, "transaction_date", "date_day", "date_key", "date_key", unknown, broadcast=True)
    f = lookup_key(f, dim_hotel_df, "hotel_name", "hotel_name", "hotel_key", "hotel_key", unknown)
    f = lookup_key(f, dim_product_df, "item_name", "product_name", "product_key", "product_key", unknown)
    out = f.select(
        surrogate_key("pos_transaction_id").alias("pos_transaction_key"), "pos_transaction_id", "date_key", "customer_key", "hotel_key", "product_key",
        "staff_id", "quantity", "unit_price", "total_amount", "payment_method",
    )
    return with_audit_columns(out, run_ts)


def fact_marketing_daily(stg_marketing: DataFrame, dim_campaign_df: DataFrame, dim_hotel_df: DataFrame,
                         dim_date_df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    unknown = literal_key(V.UNKNOWN_MEMBER)
    f = stg_marketing.withColumn("marketing_key", surrogate_key("row_id"))
    f = lookup_key(f, dim_campaign_df, "campaign_name", "campaign_name", "campaign_key", "campaign_key", unknown)
    f = lookup_key(f, dim_hotel_df, "hotel_name", "hotel_name", "hotel_key", "hotel_key", unknown)
    f = lookup_key(f, dim_date_df, "campaign_date", "date_day", "date_key", "date_key", unknown, broadcast=True)
    out = f.select(
        "marketing_key", "row_id", "campaign_key", "hotel_key", "date_key", "platform", "impressions", "clicks",
        "spend_idr", "conversions", "bookings_generated", "revenue_generated_idr", "ad_creative_id", "target_audience",
    )
    return with_audit_columns(out, run_ts)
