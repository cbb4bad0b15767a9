"""Queries without reference SQL, checked against pandas brute force on the staged rows,
against their stated error bounds, or against their laws."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, FOLDER)


def test_merge_replay_in_halves_is_the_same(spark, data_dir):
    from starmart.plans import build as B
    from starmart.plans.incremental import merge_booking_changes

    t = B.lazy_mart(spark, B.read_raw(spark, data_dir), dt.datetime(2024, 7, 1))
    updates = spark.read.parquet(os.path.join(data_dir, "booking_updates.parquet"))
    middle = updates.approxQuantile("change_id", [0.5], 0.0)[0]
    whole, _ = merge_booking_changes(t["fact_bookings"], t["dim_date"], updates)
    first, _ = merge_booking_changes(t["fact_bookings"], t["dim_date"], updates.where(F.col("change_id") <= middle))
    second, _ = merge_booking_changes(first, t["dim_date"], updates.where(F.col("change_id") > middle))
    again, _ = merge_booking_changes(whole, t["dim_date"], updates)
    cols = ["booking_id", "booking_status", "check_out_date_key", "gross_revenue_idr", "net_revenue_idr", "last_change_id"]

    def rows(df):
        return sorted(map(tuple, df.select(cols).collect()), key=str)

    assert rows(second) == rows(whole)
    assert rows(again) == rows(whole)


def test_high_water_runs_compose(spark, data_dir, scratch_dir):
    from starmart.plans.incremental import ingest_new_bookings, read_mark, stored_bookings

    raw = spark.read.parquet(os.path.join(data_dir, "raw_bookings.parquet"))
    one = os.path.join(scratch_dir, "one")
    all_rows = ingest_new_bookings(spark, raw, one, mark=None)
    assert ingest_new_bookings(spark, raw, one).count() == 0
    split = os.path.join(scratch_dir, "split")
    early = raw.where(F.col("created_at") < "2023-12-01")
    ingest_new_bookings(spark, early, split, mark=None)
    ingest_new_bookings(spark, raw, split)
    ingest_new_bookings(spark, raw, split)
    a = stored_bookings(spark, one)
    b = stored_bookings(spark, split)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert read_mark(spark, one) == read_mark(spark, split)
    assert all_rows.count() == a.count()
