"""Closes, tiers, merged guests, ad shares and weekly stays against plain Python over staged rows."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from starmart.plans import booking_analytics as BA
from starmart.sources.tables import latest_run
from tests.compare import assert_same_rows

FOLDERS = ["sf0.001", "odd"]
CLOSES = [dt.date(2024, m + 1, 1) - dt.timedelta(1) for m in range(1, 7)]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def total(values):
    return float(sum(v for v in values if v is not None))


def plain_weeks(stays, rooms):
    monday = lambda d: d - dt.timedelta(d.weekday())
    weeks = defaultdict(lambda: [0, 0, []])
    for hotel, start, end in stays:
        weeks[hotel, monday(start)][2].append((end - start).days)
        for k in range((end - start).days):
            weeks[hotel, monday(start + dt.timedelta(k))][0] += 1
    for (hotel, week), own in weeks.items():
        for name, first, last in rooms:
            if name == hotel:
                own[1] += max(0, (min(last or dt.date.max, week + dt.timedelta(6)) - max(first, week)).days + 1)
    return [(h, w, n, a, n / a if a else None, len(s), sum(s) / len(s) if s else None) for (h, w), (n, a, s) in weeks.items()]


def test_long_stays_and_rooms_that_close(spark):
    day = dt.date
    stays = [("a", day(2024, 1, 3), day(2024, 3, 20)), ("a", day(2024, 1, 7), day(2024, 1, 8)), ("a", day(2024, 5, 1), day(2024, 5, 2)), ("b", day(1969, 12, 30), day(1970, 1, 20))]
    rooms = [("a", day(2024, 1, 10), day(2024, 2, 2)), ("a", day(2023, 1, 1), None), ("a", day(2025, 1, 1), None), ("c", day(2024, 1, 1), None)]
    bookings = spark.createDataFrame([(*s, "Confirmed") for s in stays], "hotel_name string, check_in_date date, check_out_date date, booking_status string")
    got = BA.stays_by_hotel_week(bookings, spark.createDataFrame(rooms, "hotel_name string, first_night date, last_night date"))
    assert_same_rows(got.collect(), plain_weeks(stays, rooms))
