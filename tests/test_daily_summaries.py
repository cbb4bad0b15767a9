"""Tables kept per day of data: only changed days are computed again, and the result is that of a full run."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import build, quality_history
from starmart.plans import guest_analytics as GA
from starmart.sources import parts
from tests.compare import normalise


def test_a_new_day_adds_only_its_own_summaries(spark, scratch_dir, monkeypatch):
    rows = [("a", dt.date(2024, 1, 1 + i % 3), f"c{i % 7}") for i in range(40)]
    frame = lambda own: spark.createDataFrame(own, "hotel_name string, data_day date, customer_id string")
    days = lambda df: sorted(r.data_day.day for r in df.collect())
    assert days(GA.daily_guest_sketches(frame(rows), scratch_dir)) == [1, 2, 3]
    computed = []
    plain = parts.updated
    monkeypatch.setattr(GA, "updated", lambda root, now, compute: plain(root, now, lambda changed: computed.append(days(changed)) or compute(changed)))
    more = [*rows, *rows[:5], ("b", dt.date(2024, 1, 4), "c1")]
    assert days(GA.daily_guest_sketches(frame(more), scratch_dir)) == [1, 2, 3, 4]
    assert computed == [[4]]
    late = [*more, ("a", dt.date(2024, 1, 2), "late")]
    second = GA.active_guests_by_period(GA.daily_guest_sketches(frame(late), scratch_dir)).collect()
    assert computed == [[4], [2]]
    assert normalise(second) == normalise(GA.active_guests_by_period(GA.daily_guest_sketches(frame(late), scratch_dir + "/anew")).collect())
    # a day whose rows are gone disappears
    assert days(GA.daily_guest_sketches(frame(rows), scratch_dir)) == [1, 2, 3]


def test_parts_may_have_no_name(spark, scratch_dir):
    rows = spark.createDataFrame([(None, 1), ("x", 2)], "part string, value int")
    now = lambda df: df.groupBy("part").agg(parts.digest(df.columns).alias("digest"))
    compute = lambda df: lambda changed: parts.of_parts(df, changed, ["part"])
    assert normalise(parts.updated(scratch_dir, now(rows), compute(rows)).collect()) == normalise([(None, 1), ("x", 2)])
    changed = rows.withColumn("value", F.col("value") + F.col("part").isNull().cast("int"))
    assert normalise(parts.updated(scratch_dir, now(changed), compute(changed)).collect()) == normalise([(None, 2), ("x", 2)])
    assert parts.updated(scratch_dir, now(rows.limit(0)), compute(rows.limit(0))).count() == 0


@pytest.fixture(scope="module")
def mart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="starmart-checked-")
    build.build_mart(spark, build.read_raw(spark, os.path.join(data_root, "odd")), folder)
    return build.stored_tables(spark, folder)


def plain_history(tables):
    """The same, with every check counted anew over all rows up to each day."""
    days = {r.date_key: r.date_day for r in tables["dim_date"].collect()}
    members = {c.parent: {r[0] for r in tables[c.parent_table].select(c.parent_column).collect()} for c in quality_history.FACT_CHECKS if c.parent}
    result = []
    for fact, key in quality_history.DAY_KEY.items():
        rows = sorted(((days.get(r[key]), r) for r in tables[fact].collect()), key=lambda x: (x[0] is not None, x[0] or dt.date.min))
        for check in (c for c in quality_history.FACT_CHECKS if c.table == fact):
            counts, failures, new = Counter(), 0, Counter()
            at = {}
            for day, r in rows:
                value = r[check.column]
                counts[value] += 1
                new[day] += 1
                failures += {"not_null": value is None, "unique": value is not None and counts[value] == 2,
                             "relationships": value is not None and value not in members.get(check.parent, ())}[check.kind]
                at[day] = failures
            result += [(fact, check.column, check.kind, day, new[day], n) for day, n in at.items()]
    return result


def test_quality_history_matches_counting_anew(spark, mart, scratch_dir):
    history = lambda tables, root=scratch_dir: quality_history.quality_history(quality_history.daily_values(tables, root), tables).collect()
    got = history(mart)
    assert normalise(got) == normalise(plain_history(mart))
    last = {}
    for r in sorted(got, key=lambda r: r.data_day or dt.date.min):
        last[r.table_name, r.column_name, r.check_type] = r.failures
    report = {(r.table_name, r.column_name, r.check_type): r.failures for r in build.quality_report(mart).collect() if r.table_name in build.M.FACTS}
    assert last == report and len(report) == 30
    # a day less and a dimension member less
    fewer = {**mart, "dim_product": mart["dim_product"].where("product_name <> 'Coffee'"),
             "fact_marketing_daily": mart["fact_marketing_daily"].where(F.col("date_key") != F.md5(F.lit("2024-03-05")))}
    assert normalise(history(fewer)) == normalise(plain_history(fewer))
