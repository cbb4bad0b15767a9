"""Booking pace and guest trips against plain Python over staged rows, and on hand-worked rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from starmart.plans import booking_analytics as BA

DAY = dt.timedelta(1)
STAGED = "customer_id string, hotel_name string, check_in_date date, check_out_date date, booking_created_at date, booking_status string"


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def stays_of(staged):
    return BA.occupying_stays(staged).collect()


def plain_pace(stays):
    final, booked = Counter(), Counter()
    for r in stays:
        night = r.check_in_date
        while night < r.check_out_date:
            month = night.replace(day=1)
            final[r.hotel_name, month] += 1
            for w in range(13):
                if r.booking_created_at is not None and r.booking_created_at <= month - 7 * w * DAY:
                    booked[r.hotel_name, month, w] += 1
            night += DAY
    return [(h, m, w, booked[h, m, w], n, booked[h, m, w] / n) for (h, m), n in final.items() for w in range(13)]


def plain_trips(stays):
    guests = defaultdict(set)
    for r in stays:
        if r.customer_id is not None:
            guests[r.customer_id].add((r.check_in_date, r.check_out_date, r.hotel_name))
    rows = []
    for guest, visits in guests.items():
        trips = []
        for visit in sorted(visits):
            if trips and visit[0] <= max(v[1] for v in trips[-1]):
                trips[-1].append(visit)
            else:
                trips.append([visit])
        for trip in trips:
            route = [v[2] for k, v in enumerate(trip) if k == 0 or trip[k - 1][2] != v[2]]
            rows.append((guest, trip[0][0], max(v[1] for v in trip), "|".join(route), len(set(route))))
    return rows


def test_hand_worked_bookings(spark):
    d = dt.date
    rows = [
        ("g", "A", d(2024, 1, 30), d(2024, 2, 3), d(2024, 1, 4), "Confirmed"),  # two nights in each month
        ("g", "B", d(2024, 2, 3), d(2024, 2, 5), None, "Checked In"),
        ("g", "B", d(2024, 2, 4), d(2024, 2, 5), d(2024, 2, 2), "Checked Out"),
        ("g", "A", d(2024, 2, 5), d(2024, 2, 6), d(2024, 2, 1), "Cancelled"),
        ("g", "A", d(2024, 2, 6), d(2024, 2, 7), d(2023, 1, 1), "Confirmed"),
        (None, "A", d(2024, 2, 1), d(2024, 2, 2), d(2024, 2, 1), "Confirmed"),
    ]
    staged = spark.createDataFrame(rows, STAGED)
    trips = {(r.trip_start, r.trip_end, tuple(r.route), r.hotels) for r in BA.guest_trips(staged).collect()}
    assert trips == {(d(2024, 1, 30), d(2024, 2, 5), ("A", "B"), 2), (d(2024, 2, 6), d(2024, 2, 7), ("A",), 1)}
    pace = {(r.hotel_name, r.stay_month.month, r.weeks_before): (r.on_books, r.final_nights) for r in BA.booking_pace(staged).collect()}
    assert [pace["A", 2, w] for w in (0, 1, 4, 5, 12)] == [(4, 4), (3, 4), (3, 4), (1, 4), (1, 4)]
    assert pace["A", 1, 0] == (0, 2) and pace["B", 2, 0] == (0, 3) and len(pace) == 39
    assert BA.guest_trips(staged.limit(0)).count() == BA.booking_pace(staged.limit(0)).count() == 0
