"""Hand-worked edge cases of the cleaning rules and the mart (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.keys import literal_key
from starmart.plans.marts import dim_customer

RUN = dt.datetime(2024, 7, 1)
D = dt.date


def booking(**kw):
    base = {"BookingID": "B1", "hotel_name": "Alaya Ubud", "customer_id": "C1"}
    base.update(kw)
    return base


def test_surrogate_keys(spark):
    row = spark.range(1).select(
        literal_key("GUEST").alias("g"), literal_key("Unknown").alias("u"),
        F.md5(F.lit(D(2024, 1, 1)).cast("string")).alias("d"),
    ).first()
    assert (row.g, row.u, row.d) == (
        "33e9232989576b5cfaa06654217d7a1a", "88183b946cc5f0e8c96b2e66e1c74a7e", "f867f4b1ba30bf4bbed342c32b89110c",
    )
