"""Forecast of occupied room nights from booking pace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.intervals import spread_over_days
from starmart.plans.booking_analytics import OCCUPYING_STATUSES, occupying_stays


def room_night_forecast(stg_bookings: DataFrame, cutoff: dt.date, first_week: dt.date, weeks: int, history_days: int = 112) -> DataFrame:
    """``hotel_name, week_start, room_nights`` for ``weeks`` weeks from ``first_week`` on, as far as it
    can be told from bookings made before ``cutoff``.

    A coming night is made of the rooms already booked, less those that will be cancelled, and of
    bookings still to come. Both are learned from the nights of the last ``history_days`` days, by how
    long ahead they were booked: a night ``k`` days after the cut-off can still be booked ``k`` days
    ahead or less. Some bookings have no readable creation date and can't be seen here; they are taken
    to be as common as unreadable check-in dates.
    """
    known = stg_bookings.where(F.col("booking_created_at") < F.lit(cutoff))
    ahead, end = (first_week - cutoff).days, (first_week - cutoff).days + 7 * weeks - 1
    nights = spread_over_days(
        known.where(F.col("hotel_name").isNotNull() & (F.col("check_out_date") > F.col("check_in_date"))).select(
            "hotel_name", "check_in_date", F.least("check_out_date", F.lit(first_week + dt.timedelta(7 * weeks))).alias("check_out_date"),
            "booking_created_at", "booking_status"),
        "check_in_date", "check_out_date", "night")

    past = nights.where(F.col("night").between(F.lit(cutoff - dt.timedelta(history_days)), F.lit(cutoff - dt.timedelta(1)))).groupBy(
        "hotel_name", F.datediff("night", "booking_created_at").alias("lead")
    ).agg(F.count("*").alias("booked"), F.count_if(F.col("booking_status").isin(*OCCUPYING_STATUSES)).alias("used"))
    after = lambda first: F.explode(F.sequence(first, F.lit(end))).alias("k")
    to_come = past.where(F.col("lead") <= end).select("hotel_name", after(F.greatest("lead", F.lit(ahead))), (F.col("used") / history_days).alias("n"))

    # a row for each coming day
    kept = past.groupBy("lead").agg(F.sum("booked").alias("booked"), F.sum("used").alias("used")).where(F.col("lead") > ahead).select(
        F.explode(F.sequence(F.lit(ahead), F.least(F.col("lead") - 1, F.lit(end)))).alias("k"), "booked", "used").groupBy("k").agg(
        (F.sum("used") / F.sum("booked")).alias("kept"))
    on_books = nights.where(F.col("night") >= F.lit(first_week)).groupBy("hotel_name", F.datediff("night", F.lit(cutoff)).alias("k")).agg(
        F.count("*").alias("booked")).join(F.broadcast(kept), "k", "left").select(
        "hotel_name", "k", (F.col("booked") * F.coalesce("kept", F.lit(1.0))).alias("n"))

    hotels = occupying_stays(known).where(F.col("check_in_date") < F.lit(cutoff)).select("hotel_name").distinct()
    every_week = hotels.select("hotel_name", F.explode(F.sequence(F.lit(ahead), F.lit(end), F.lit(7))).alias("k"), F.lit(0.0).alias("n"))
    readable = F.broadcast(known.agg((F.count("check_in_date") / F.count("*")).alias("readable")))
    week: Column = F.date_add(F.lit(first_week), (F.floor((F.col("k") - ahead) / 7) * 7).cast("int"))
    expected = to_come.unionByName(on_books).join(hotels, "hotel_name", "left_semi").unionByName(every_week)
    return expected.groupBy("hotel_name", week.alias("week_start")).agg(F.sum("n").alias("n")).join(readable).select(
        "hotel_name", "week_start", (F.col("n") / F.col("readable")).alias("room_nights"))
