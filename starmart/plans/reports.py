"""Analyst reports over the star schema (fact and dimension DataFrames in, small result out).

Money is summed as decimals, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum, rounded_percentage, safe_ratio
from starmart.operators.dimensional import star_join
from starmart.plans import vocabulary as V


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column, computed in decimal and returned as double; NULL if all NULL."""
    return money_sum(c).cast("double")


def stayed(status: str = "booking_status") -> Column:
    """True for bookings whose guest actually stayed (checked in or out)."""
    return F.col(status).isin(*V.STAYED_STATUSES)


def monthly_revenue_by_hotel(fact_bookings: DataFrame, dim_hotel: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Gross and net booking revenue per hotel and check-in month; unmatched bookings drop out."""
    joined = star_join(
        fact_bookings.select("hotel_key", "check_in_date_key", "gross_revenue_idr", "net_revenue_idr"),
        [(dim_hotel.select("hotel_key", "hotel_name"), "hotel_key"),
         (dim_date.select(F.col("date_key").alias("check_in_date_key"), "year_month"), "check_in_date_key")],
    )
    return (
        joined.groupBy("hotel_name", "year_month")
        .agg(exact_sum("gross_revenue_idr").alias("gross_revenue"), exact_sum("net_revenue_idr").alias("net_revenue"))
        .orderBy("hotel_name", "year_month")
    )


def fb_spend_per_booking(fact_bookings: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Average POS spend per stayed booking, pairing bookings and POS lines on customer and
    hotel key with no date condition.

    Each POS line counts once per stayed booking row of its (customer, hotel). Instead of
    materialising those pairs, POS is first summed per (customer, hotel), so the join emits
    one row per booking row whatever the group sizes.
    """
    keys = ["customer_key", "hotel_key"]
    pos = fact_pos.groupBy(*keys).agg(money_sum("total_amount").alias("pos_total"))
    bookings = fact_bookings.where(stayed()).select("booking_id", *keys)
    paired = bookings.join(pos, keys, "inner")
    return paired.agg(
        F.try_divide(
            F.coalesce(F.sum("pos_total"), F.lit(0)).cast("double"),
            F.count_distinct("booking_id").cast("double"),
        ).alias("fb_per_booking")
    )


def conversion_by_channel(fact_bookings: DataFrame) -> DataFrame:
    """Bookings per channel and the percentage that reached check-in or check-out."""
    return (
        fact_bookings.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(stayed()).alias("completed"))
        .select("channel", "total", rounded_percentage("completed", "total", 1).alias("completion_pct"))
        .orderBy(F.col("total").desc(), F.col("channel").asc_nulls_first())
    )


def roas_by_campaign(fact_marketing: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Summed attributed revenue over summed spend per campaign, NULL at zero spend."""
    joined = star_join(fact_marketing.select("campaign_key", "spend_idr", "revenue_generated_idr"),
                       [(dim_campaign.select("campaign_key", "campaign_name"), "campaign_key")])
    return (
        joined.groupBy("campaign_name")
        .agg(
            money_sum("revenue_generated_idr").alias("revenue"),
            money_sum("spend_idr").alias("spend"),
        )
        .select("campaign_name", safe_ratio("revenue", "spend").alias("roas"))
        .orderBy(F.col("roas").desc_nulls_last(), F.col("campaign_name"))
    )


def revenue_rollup_hotel_channel(fact_bookings: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Bookings and net revenue per (hotel, channel), per hotel, and in total; ``level``
    tells a subtotal from a real NULL channel."""
    joined = fact_bookings.select("hotel_key", "channel", "net_revenue_idr").join(
        dim_hotel.select("hotel_key", "hotel_name"), "hotel_key"
    )
    agg = joined.rollup("hotel_name", "channel").agg(
        F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("bookings"), exact_sum("net_revenue_idr").alias("net_revenue")
    )
    level = F.when(F.col("__g") == 0, F.lit("hotel_channel")).when(F.col("__g") == 1, F.lit("hotel")).otherwise(F.lit("total"))
    return agg.select(level.alias("level"), "hotel_name", "channel", "bookings", "net_revenue")


def hotel_revenue_mom_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth of net revenue per hotel; the previous month is the calendar
    month just before, NULL when the report has no row for it."""
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    prev = monthly.select(
        "hotel_name",
        F.date_format(F.add_months(month_start, 1), "yyyy-MM").alias("year_month"),
        F.col("net_revenue").alias("prev_net_revenue"),
    )
    joined = monthly.select("hotel_name", "year_month", "net_revenue").join(prev, ["hotel_name", "year_month"], "left")
    growth = F.try_divide(F.lit(100.0) * (F.col("net_revenue") - F.col("prev_net_revenue")), F.col("prev_net_revenue"))
    return joined.withColumn("growth_pct", F.when(F.col("prev_net_revenue") != 0, growth))
