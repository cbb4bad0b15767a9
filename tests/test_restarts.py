"""Loads and streams that stop halfway, and inputs that change between runs. All rows are made up."""

import datetime as dt
import os

import pytest

from starmart.plans import incremental
from starmart.plans.booking_analytics import bookings_fx_asof_revenue
from starmart.plans.ingest import load_files, quarantined_lines


def _ids(df):
    return sorted(r.BookingID for r in df.collect())


def test_stop_before_the_mark_repeats_and_loses_nothing(spark, scratch_dir, monkeypatch):
    rows = [("a", "2024-01-01"), ("b", "2024-01-02"), ("bad1", "TBD"), ("c", "2024-01-03"), ("d", "2024-01-03"), ("bad2", None)]

    def delivered(n):
        return spark.createDataFrame(rows[:n], "BookingID string, created_at string")

    incremental.ingest_new_bookings(spark, delivered(3), scratch_dir)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    more = delivered(4)
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # called to store the mark
        with pytest.raises(RuntimeError):
            incremental.ingest_new_bookings(spark, more, scratch_dir)
    assert _ids(incremental.stored_bookings(spark, scratch_dir)) == ["a", "b"]
    assert _ids(incremental.ingest_new_bookings(spark, delivered(6), scratch_dir)) == ["c", "d"]
    assert _ids(incremental.stored_bookings(spark, scratch_dir)) == ["a", "b", "c", "d"]
    load = incremental.latest_run(spark, scratch_dir, incremental.LOADED)
    assert _ids(spark.read.parquet(incremental.latest_run(spark, load + "/quarantine"))) == ["bad1", "bad2"]
    assert incremental.read_mark(spark, scratch_dir) == dt.date(2024, 1, 3)


def _made(path):
    os.makedirs(path, exist_ok=True)
    return path


def test_lines_of_unknown_feeds_are_quarantined(spark, scratch_dir):
    lines = spark.createDataFrame([("menus_p1_1.csv", 1, "h"), ("menus_p1_1.csv", 2, "soup,1")], "file_name string, line_no long, line string")
    assert [(r.status, r.rows) for r in load_files(lines, scratch_dir).collect()] == [("failed", 0)]
    assert [(r.line, r.reason) for r in quarantined_lines(spark, scratch_dir).collect()] == [("soup,1", "field_count")]


def test_bookings_after_the_last_rate_use_it(spark):
    bookings = spark.createDataFrame(
        [("late", "USD", 10.0, 2, dt.date(9999, 1, 1), 1.0), ("between", "USD", 10.0, 1, dt.date(2024, 1, 2), 1.0),
         ("early", "USD", 10.0, 1, dt.date(2023, 1, 1), 1.0), ("ended", "EUR", 1.0, 1, dt.date(2024, 1, 4), 1.0)],
        "booking_id string, currency string, rate_per_night double, nights long, booking_created_at date, gross_revenue_idr double")
    rates = spark.createDataFrame(
        [("USD", dt.date(2024, 1, 1), 100.0), ("USD", dt.date(2024, 1, 5), 200.0), ("EUR", dt.date(2024, 1, 1), 7.0)],
        "currency string, rate_date date, rate_to_idr double")
    got = {r.booking_id: r.gross_at_daily_rate for r in bookings_fx_asof_revenue(bookings, rates).collect()}
    assert got == {"late": 4000.0, "between": 1000.0, "early": None, "ended": 7.0}
