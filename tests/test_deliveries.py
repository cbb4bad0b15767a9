"""Delivered files end in the same mart however they arrive. Changed lines are made up."""

import csv
import os

import pytest

from starmart.plans import deliveries, ingest


@pytest.fixture()
def lines(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_lines.parquet")).cache()


def summary(spark, root):
    return deliveries.hotel_summary(deliveries.published_mart(spark, root)).collect()


def test_only_new_and_changed_files_are_loaded(spark, scratch_dir):
    def deliver(**files):
        rows = [(f"marketing_performance_p1_{name}.csv", i, text) for name, own in files.items() for i, text in enumerate(["header", *own], 1)]
        report = ingest.load_files(spark.createDataFrame(rows, "file_name string, line_no long, line string"), scratch_dir)
        return {r.file_name[-5]: (r.status, r.rows) for r in report.collect()}

    def held():
        return sorted(r.row_id for r in ingest.raw_rows(spark, scratch_dir)["raw_marketing_performance"].collect())

    def loads():
        return {r.file_name[-5]: r.load for r in ingest.manifest(spark, scratch_dir).collect()}

    good = lambda *ids: [f"{i},c,p,h,2024-01-01,1,1,1.5,1,1,2.5,a,t" for i in ids]
    assert deliver(**{"1": good(1, 2), "2": good(3), "3": []}) == {"1": ("loaded", 2), "2": ("loaded", 1), "3": ("loaded", 0)}
    first = loads()
    assert deliver(**{"1": good(1, 2), "2": good(4, 5)}) == {"1": ("loaded", 2), "2": ("loaded", 2)}
    assert held() == [1, 2, 4, 5]
    assert loads()["1"] == first["1"] and loads()["3"] == first["3"] and loads()["2"] > first["2"]
    assert deliver(**{"1": [*good(1), "x"]}) == {"1": ("failed", 0)}
    assert held() == [4, 5]
    assert [r.line for r in ingest.quarantined_lines(spark, scratch_dir).collect()] == ["x"]
    assert sorted(r.row_id for r in ingest.good_rows(spark, scratch_dir, "marketing_performance").collect()) == [1, 4, 5]
    assert deliver(**{"1": good(7)}) == {"1": ("loaded", 1)}
    assert held() == [4, 5, 7]
    assert ingest.quarantined_lines(spark, scratch_dir).count() == 0
