"""Generic operators against brute-force Python versions on small generated rows."""

import csv
import datetime as dt
import io
import random
import statistics

import pytest
from pyspark.sql import functions as F

from starmart.operators.dedupe import keep_first, keep_first_by_id
from starmart.operators.graph import connected_components
from starmart.operators.intervals import dense_asof_table, overlap_pairs
from starmart.plans.booking_analytics import overlapping_stays


def test_overlap_pairs_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows.append((rng.choice(["g1", "g2"]), f"id{rng.randint(0, 120):03d}", start, start + dt.timedelta(days=rng.randint(1, 30))))
    df = spark.createDataFrame(rows, "g string, id string, s date, e date")
    got = {}
    for r in overlap_pairs(df, ["g"], "id", "s", "e", bucket_days=5).collect():
        key = (r.g, r.id_a, r.id_b)
        got[key] = max(got.get(key, 0), r.overlap_days)
    expect = {}
    for g1, a, s1, e1 in rows:
        for g2, b, s2, e2 in rows:
            if g1 == g2 and a < b and s1 < e2 and s2 < e1:
                key = (g1, a, b)
                expect[key] = max(expect.get(key, 0), (min(e1, e2) - max(s1, s2)).days)
    assert got == expect


def test_components_of_a_group_with_many_links_take_few_jobs(spark):
    pairs = spark.createDataFrame([(n, f"{k}") for n in range(30) for k in range(20)], "node int, link string")
    spark.sparkContext.setJobGroup("components", "connected components")
    connected_components(pairs.select("node"), pairs)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    assert jobs <= 15, jobs


def test_connected_components_matches_union_find(spark):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(200)]
    links = [(rng.choice(nodes), f"l{rng.randint(0, 150)}") for _ in range(260)]
    links += [(n, "hub") for n in nodes[:40]]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in links:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expect = {n: min(groups[find(n)]) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, link string"),
    )
    assert {r.node: r.component for r in got.collect()} == expect


def test_connected_components_long_chain(spark):
    # A path of 300 nodes where each link joins two neighbours; propagation alone would
    # need 300 rounds.
    nodes = [f"n{i:04d}" for i in range(300)]
    order = list(reversed(nodes))
    links = [(order[i], f"l{i}") for i in range(299)] + [(order[i + 1], f"l{i}") for i in range(299)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(links, "node string, link string"),
        max_iterations=40,
    )
    assert {r.component for r in got.collect()} == {"n0000"}


def test_dense_asof_matches_brute_force(spark):
    rates = [("USD", dt.date(2024, 1, 2), 1.0), ("USD", dt.date(2024, 1, 5), 2.0), ("EUR", dt.date(2024, 1, 3), 3.0)]
    df = spark.createDataFrame(rates, "currency string, rate_date date, rate_to_idr double")
    dense = dense_asof_table(df, "currency", "rate_date", "rate_to_idr", F.lit(dt.date(2024, 1, 9)))
    got = {(r.currency, r.day): (r.rate_date, r.value) for r in dense.collect()}
    for cur in ("USD", "EUR"):
        for d in range(1, 10):
            day = dt.date(2024, 1, d)
            known = [(rd, v) for c, rd, v in rates if c == cur and rd <= day]
            if known:
                assert got[(cur, day)] == max(known)
            else:
                assert (cur, day) not in got


LINES = [
    'a,1,2.5',
    '"x, ""quoted""",2,',
    ',,',
    '"unclosed,1,2',
    'a,b',
    'a,1.5,2',
    'a,,x',
    'a,1,2,3',
    '"",7,1e3',
    ' sp ,+3, 4 ',
]


def test_rows_with_an_id_are_sorted_only_after_the_shuffle(spark):
    ids = ["a", "b", "b", "b", " b", "", "", " ", None, None, None]
    rows = spark.createDataFrame([(i, n % 4, str(n)) for n, i in enumerate(ids)], "id string, v long, note string").repartition(3)
    ranking = [F.col("v").desc()]
    found = keep_first_by_id(rows, "id", ranking)
    assert sorted(map(str, found.collect())) == sorted(map(str, keep_first(rows, ["id"], ranking).collect()))
    with_id, without = found._jdf.queryExecution().sparkPlan().toString().split("Union")[1].split("+- Project")[:2]
    assert "Window" not in with_id and "WindowGroupLimit" in without  # a common missing id stays small


def test_overlapping_stays_gather_only_pairs_of_resent_bookings(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [("a", 1, 4), ("b", 3, 9), ("b", 2, 9), ("c", 8, 12), ("c", 8, 12), ("d", 20, 21)]  # b was sent again
    stays = spark.createDataFrame([("Booked", i, "g", "h", day(s), day(e)) for i, s, e in rows],
                                  "booking_status string, booking_id string, customer_id string, hotel_name string, check_in_date date, check_out_date date")
    found = overlapping_stays(stays)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [("a", "b", 2), ("b", "c", 1)]
    assert found._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
