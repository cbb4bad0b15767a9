"""Point-of-sale analytics: spend during stays, attach rates, item rankings, category
pivots, payment mix, staff ranks, item pairs, duplicate and date-format profiles, and
approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_by_shape, year_month
from starmart.functions.numbers import MONEY, money_sum, safe_ratio, times_quantity
from starmart.functions.text import trim_text
from starmart.plans import vocabulary as V
from starmart.plans.reports import stayed
from starmart.plans.staging import RAW_POS_COLUMNS



def zero_money() -> Column:
    """Money zero, for sums that must be 0 rather than NULL when empty."""
    return F.lit(0).cast(MONEY)


def _stays(stg_bookings: DataFrame) -> DataFrame:
    """Distinct stayed booking rows with their multiplicity ``__m``."""
    cols = ["booking_id", "hotel_name", "customer_id", "check_in_date", "check_out_date"]
    return stg_bookings.where(
        stayed() & F.col("customer_id").isNotNull() & F.col("hotel_name").isNotNull()
        & F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
    ).groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))


def stay_spend(stg_bookings: DataFrame, stg_pos: DataFrame) -> DataFrame:
    """Per distinct stay (with multiplicity ``__m``): POS lines of that guest at that hotel
    dated within the stay (both ends included) and their amount.

    POS is first summed per (guest, hotel, day) and each stay is listed once per month it
    touches, so the join matches at most 31 rows per stay and month, however many lines a
    guest (such as a house account) has.
    """
    daily = stg_pos.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "customer_id", "hotel_name", F.col("transaction_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("amount"))
    stays = _stays(stg_bookings)
    first = F.trunc("check_in_date", "month")
    touched = F.when(F.col("check_out_date") >= F.col("check_in_date"),
                     F.sequence(first, F.col("check_out_date"), F.expr("interval 1 month")))
    months = stays.withColumn("month", F.explode_outer(touched)).alias("s")
    daily = daily.withColumn("month", F.trunc("day", "month")).alias("p")
    bought = [F.col(f"s.{c}") == F.col(f"p.{c}") for c in ("customer_id", "hotel_name", "month")]
    bought.append(F.col("p.day").between(F.col("s.check_in_date"), F.col("s.check_out_date")))
    keys = ["booking_id", "hotel_name", "customer_id", "check_in_date", "check_out_date", "__m"]
    return months.join(daily, bought, "left").groupBy(*[F.col(f"s.{k}") for k in keys]).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("pos_lines"), money_sum("amount").alias("fb_spend")
    )


def fb_spend_during_stay(stg_bookings: DataFrame, stg_pos: DataFrame) -> DataFrame:
    """Per stay with at least one purchase: POS lines of that guest at that hotel dated within the stay, and their amount."""
    s = stay_spend(stg_bookings, stg_pos).where(F.col("pos_lines") > 0)
    return s.select(
        "booking_id", "hotel_name", "customer_id", "check_in_date",
        F.col("pos_lines").cast("long").alias("pos_lines"), "fb_spend",
        F.explode(F.array_repeat(F.lit(1), F.col("__m").cast("int"))).alias("__copy"),
    ).drop("__copy")


def fb_attach_rate(stg_bookings: DataFrame, stg_pos: DataFrame) -> DataFrame:
    """Per hotel: stays, stays with a purchase during the stay, the attach rate and the mean spend of attached stays."""
    s = stay_spend(stg_bookings, stg_pos)
    attached = F.coalesce(F.col("pos_lines"), F.lit(0)) > 0
    with_spend = attached & F.col("fb_spend").isNotNull()
    agg = s.groupBy("hotel_name").agg(
        F.sum("__m").alias("stays"),
        F.sum(F.when(attached, F.col("__m")).otherwise(0)).alias("attached"),
        money_sum(F.when(with_spend, times_quantity("fb_spend", "__m"))).alias("__spend"),
        F.sum(F.when(with_spend, F.col("__m"))).alias("__n"),
    )
    return agg.select(
        "hotel_name", F.col("stays").cast("long"), F.col("attached").cast("long"),
        safe_ratio("attached", "stays").alias("attach_rate"),
        safe_ratio("__spend", "__n").alias("avg_spend_attached"),
    )


def top_items_by_outlet(stg_pos: DataFrame, top: int = 5) -> DataFrame:
    """Items ranked by revenue within each outlet (rank with gaps; ties may give more than ``top`` rows)."""
    agg = stg_pos.where(F.col("outlet_name").isNotNull() & F.col("item_name").isNotNull()).groupBy(
        "outlet_name", "item_name"
    ).agg(F.sum("quantity").alias("quantity"), F.coalesce(money_sum("total_amount"), zero_money()).alias("revenue"))
    w = Window.partitionBy("outlet_name").orderBy(F.col("revenue").desc())
    return agg.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def fb_category_pivot(stg_pos: DataFrame) -> DataFrame:
    """Monthly POS sales per hotel with one column per category (food, beverage, dessert, other) and their total."""
    cat = F.col("category")

    def part(cond: Column) -> Column:
        return F.coalesce(money_sum(F.when(cond, F.col("total_amount"))), zero_money())

    agg = stg_pos.where(F.col("transaction_date").isNotNull()).groupBy(
        "hotel_name", year_month("transaction_date").alias("year_month")
    ).agg(
        part(cat == "Food").alias("food"),
        part(cat == "Beverage").alias("beverage"),
        part(cat == "Dessert").alias("dessert"),
        part(cat.isNull() | ~cat.isin("Food", "Beverage", "Dessert")).alias("other"),
    )
    return agg.withColumn("total", (F.col("food") + F.col("beverage") + F.col("dessert") + F.col("other")).cast(MONEY))


def payment_mix_by_hotel(stg_pos: DataFrame) -> DataFrame:
    """Transactions and amount per hotel and payment method, with the method's share of the hotel's amount."""
    agg = stg_pos.groupBy("hotel_name", "payment_method").agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(money_sum("total_amount"), zero_money()).alias("amount")
    )
    hotel_total = F.sum("amount").over(Window.partitionBy("hotel_name"))
    return agg.withColumn("share_of_amount", safe_ratio(F.col("amount"), hotel_total))


def staff_sales_rank(stg_pos: DataFrame) -> DataFrame:
    """Monthly transactions and revenue per staff member within each hotel, dense-ranked by revenue."""
    agg = stg_pos.where(F.col("staff_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "hotel_name", year_month("transaction_date").alias("year_month"), "staff_id"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(money_sum("total_amount"), zero_money()).alias("revenue"))
    w = Window.partitionBy("hotel_name", "year_month").orderBy(F.col("revenue").desc())
    return agg.withColumn("rank", F.dense_rank().over(w).cast("int"))


def pos_item_pairs(stg_pos: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Item pairs bought together by one guest at one outlet on one day, in >= min_baskets
    baskets. Items are made distinct per basket first, so a basket contributes each pair
    once however many lines it has."""
    basket = ["customer_id", "outlet_name", "transaction_date"]
    items = stg_pos.where(
        F.col("customer_id").isNotNull() & F.col("outlet_name").isNotNull() & F.col("transaction_date").isNotNull()
        & F.col("item_name").isNotNull() & (F.col("item_name") != "")
    ).select(*basket, "item_name").distinct()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("k"))
    multi = sizes.where(F.col("k") >= 2)
    total_baskets = multi.count()
    a = items.join(multi.select(*basket), basket, "left_semi").select(*basket, F.col("item_name").alias("item_a"))
    b = items.select(*basket, F.col("item_name").alias("item_b"))
    pairs = a.join(b, basket).where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets)
    return counted.withColumn("support", F.col("baskets") / F.lit(float(total_baskets) if total_baskets else None))


def pos_duplicate_ids(raw_pos: DataFrame) -> DataFrame:
    """Ids arriving more than once (after trimming) and how their copies differ."""
    rows = raw_pos.where(F.col("pos_transaction_id").isNotNull()).select(
        trim_text("pos_transaction_id").alias("__tid"), *RAW_POS_COLUMNS
    )
    distinct_rows = rows.groupBy("__tid", *RAW_POS_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    per = distinct_rows.groupBy("__tid").agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("__distinct"),
        F.count_distinct("pos_transaction_id").alias("id_spellings"),
        F.count_distinct("transaction_date").alias("date_texts"),
        F.count_distinct(parse_by_shape("transaction_date", V.POS_DATE_SHAPES)).alias("dates"),
    ).where(F.col("copies") > 1)
    return per.select(
        F.col("__tid").alias("pos_transaction_id"), F.col("copies").cast("long"),
        (F.col("copies") - F.col("__distinct")).cast("long").alias("exact_copies"),
        "id_spellings", "date_texts", "dates",
    )


def date_shape(c: Column) -> Column:
    """Name of the shape of a trimmed POS date text."""
    expr = F.when(c.isNull(), F.lit("null"))
    for (regex, _), name in zip(V.POS_DATE_SHAPES, V.POS_DATE_SHAPE_NAMES):
        expr = expr.when(c.rlike(regex), F.lit(name))
    return expr.otherwise(F.lit("other"))


def pos_date_format_profile(raw_pos: DataFrame) -> DataFrame:
    """Rows per shape of the raw POS date text and how many of them read as a date."""
    text = trim_text("transaction_date")
    rows = raw_pos.select(date_shape(text).alias("shape"), parse_by_shape("transaction_date", V.POS_DATE_SHAPES).alias("d"))
    agg = rows.groupBy("shape").agg(F.count(F.lit(1)).alias("rows"), F.count("d").alias("parsed"))
    return agg.withColumn("unparsed", F.col("rows") - F.col("parsed"))


def infer_date_order(raw_pos: DataFrame) -> DataFrame:
    """Whether slash and dash dates are day-first or month-first, from values over 12."""
    text = trim_text("transaction_date")
    shape = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.lit("slash")).when(text.rlike(r"^\d{2}-\d{2}-\d{4}\z"), F.lit("dash"))
    rows = raw_pos.select(shape.alias("shape"), F.substring(text, 1, 2).cast("int").alias("a"), F.substring(text, 4, 2).cast("int").alias("b"))
    agg = rows.where(F.col("shape").isNotNull()).groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("a") > 12).alias("first_over_12"),
        F.count_if(F.col("b") > 12).alias("second_over_12"),
    )
    shapes = raw_pos.sparkSession.createDataFrame([("slash",), ("dash",)], "shape string")
    out = shapes.join(agg, "shape", "left").select(
        "shape", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "first_over_12", "second_over_12")]
    )
    order = (
        F.when((F.col("first_over_12") > 0) & (F.col("second_over_12") == 0), F.lit("day_first"))
        .when((F.col("second_over_12") > 0) & (F.col("first_over_12") == 0), F.lit("month_first"))
        .otherwise(F.lit("ambiguous"))
    )
    return out.withColumn("order", order)


def approx_pos_amount_quantiles_by_outlet(stg_pos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Line count and approximate 50th, 90th and 99th percentile of amounts per outlet (each value is one of the outlet's amounts)."""
    rows = stg_pos.where(F.col("outlet_name").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("outlet_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "outlet_name", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_items(stg_pos: DataFrame, top: int = 10) -> DataFrame:
    """The most frequently sold items. Counts are exact (a partially aggregated group-by per
    item), which is within any approximation bound; the top rows come from a distributed
    top-k, not a global sort."""
    counts = stg_pos.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("item_name")).limit(top)


def pos_landing_delay_by_outlet(raw_pos: DataFrame, grace_days: int = 2) -> DataFrame:
    """Feed freshness per outlet: raw POS lines with a readable sale date, how many landed on
    or after midnight UTC ``grace_days`` after the sale day (late, so left out of streaming
    daily revenue), their share, and the largest delay in whole days. Every delivered copy
    counts, since each one landed."""
    rows = raw_pos.select(
        trim_text("outlet_name").alias("outlet_name"),
        parse_by_shape("transaction_date", V.POS_DATE_SHAPES).alias("sale_day"),
        F.col("loaded_at"),
    ).where(F.col("sale_day").isNotNull())
    epoch = F.lit("1970-01-01").cast("date")
    deadline = F.datediff(F.date_add("sale_day", grace_days), epoch).cast("long") * 86400
    delay_days = F.floor((F.unix_timestamp("loaded_at") - F.datediff("sale_day", epoch).cast("long") * 86400) / 86400)
    agg = rows.groupBy("outlet_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.unix_timestamp("loaded_at") >= deadline).alias("late_lines"),
        F.max(delay_days).cast("long").alias("max_delay_days"),
    )
    return agg.select("outlet_name", "lines", "late_lines", safe_ratio("late_lines", "lines").alias("late_share"), "max_delay_days")
