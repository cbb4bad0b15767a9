"""Booking analytics over staged bookings: occupancy, rates, cancellations, channels,
discounts, currencies, repeat guests, RFM segments and double bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_date, year_month
from starmart.functions.numbers import money_sum, safe_ratio, to_decimal
from starmart.functions.text import upper_code
from starmart.operators.intervals import dense_asof_table, overlap_pairs, spread_over_days
from starmart.operators.ranking import count_ranked_below, exact_median
from starmart.plans import vocabulary as V
from starmart.plans.reports import exact_sum, stayed
from starmart.plans.staging import stage_bookings
from starmart.session import ensure_checkpoint_dir

OCCUPYING_STATUSES = ("Confirmed", "Checked In", "Checked Out")
DIGITAL_CHANNELS = ("Online", "Ota", "Direct")


def _share_within(count: str, *partition: str) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1))
    return F.col(count) / F.sum(count).over(w)


def repeat_guest_rate(stg_bookings: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Share of known guests with two or more distinct bookings at the same hotel."""
    known = stg_bookings.where(F.col("customer_id").isNotNull()).join(
        stg_customers.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi"
    )
    per_guest = known.groupBy("hotel_name", "customer_id").agg(F.count_distinct("booking_id").alias("n"))
    return per_guest.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("guests"), F.count_if(F.col("n") >= 2).alias("repeat_guests")
    ).withColumn("repeat_rate", safe_ratio("repeat_guests", "guests"))


def customer_rfm_segments(stg_bookings: DataFrame, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Recency, frequency and monetary scores (1-5, 5 best) per guest with stayed bookings.

    A score is ``1 + floor(5 * W / N)`` with W the guests strictly worse on that measure, so
    ties share a score. W is computed by a distributed rank, not a single-partition window.
    """
    ensure_checkpoint_dir(stg_bookings.sparkSession)
    rows = stg_bookings.where(stayed() & F.col("customer_id").isNotNull() & F.col("check_in_date").isNotNull())
    per = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("check_in_date")).alias("recency_days"),
        F.count_distinct("booking_id").alias("frequency"),
        money_sum(F.coalesce(F.col("net_revenue_idr"), F.lit(0.0))).cast("double").alias("monetary"),
    ).checkpoint()
    total = per.count()

    def score(w: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(total))).cast("int")

    # W for recency = rows with greater recency = count ranked below in descending order.
    ranked = count_ranked_below(per, "recency_days", "w_r", descending=True)
    ranked = count_ranked_below(ranked, "frequency", "w_f", descending=False)
    ranked = count_ranked_below(ranked, "monetary", "w_m", descending=False)
    out = ranked.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary",
        score("w_r").alias("r_score"), score("w_f").alias("f_score"), score("w_m").alias("m_score"),
    )
    return out.withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))


def overlapping_stays(stg_bookings: DataFrame) -> DataFrame:
    """Pairs of one guest's bookings at one hotel whose nights overlap."""
    rows = stg_bookings.where(
        ~F.col("booking_status").isin("Cancelled", "No Show")
        & F.col("booking_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("hotel_name").isNotNull()
        & F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
        & (F.col("check_out_date") > F.col("check_in_date"))
    ).groupBy("customer_id", "hotel_name", "booking_id").agg(F.collect_set(F.struct("check_in_date", "check_out_date")).alias("stays"))
    stays = rows.select("customer_id", "hotel_name", "booking_id", (F.size("stays") > 1).alias("resent"), F.explode("stays").alias("stay")).select("*", "stay.*")
    pairs = overlap_pairs(stays, ["customer_id", "hotel_name"], "booking_id", "check_in_date", "check_out_date", carry=["resent"]).select(
        "customer_id", "hotel_name", F.col("id_a").alias("booking_id_a"), F.col("id_b").alias("booking_id_b"),
        F.col("overlap_days").cast("int").alias("overlap_nights"), (F.col("resent_a") | F.col("resent_b")).alias("repeats"))
    # Only bookings with several versions can meet more than once. A guest's pairs grow with the
    # square of the bookings, so the others aren't gathered to look for repeats.
    again = pairs.where("repeats").groupBy(*pairs.columns[:4]).agg(F.max("overlap_nights").alias("overlap_nights"))
    return pairs.where(~F.col("repeats")).drop("repeats").unionByName(again)


def booking_repair_summary(raw_bookings: DataFrame) -> DataFrame:
    """Per staged hotel: bookings whose revenue, check-out, status or check-in staging had
    to impute, repair or flag."""
    s = stage_bookings(raw_bookings, extra=["TotalRevenue_IDR", "CheckInDate", "check_out_date"])
    raw_out = parse_iso_date("raw_check_out_date")
    inverted = raw_out.isNotNull() & (raw_out < F.col("check_in_date"))
    return s.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("raw_TotalRevenue_IDR").isNull() & F.col("gross_revenue_idr").isNotNull()).alias("revenue_imputed"),
        F.count_if(F.col("gross_revenue_idr").isNull()).alias("revenue_missing"),
        F.count_if(inverted & F.col("nights").isNotNull()).alias("checkout_repaired"),
        F.count_if(inverted & F.col("nights").isNull()).alias("checkout_unrepairable"),
        F.count_if(F.col("booking_status") == V.UNKNOWN_STATUS).alias("status_unknown"),
        F.count_if(F.col("raw_CheckInDate").isNotNull() & F.col("check_in_date").isNull()).alias("checkin_unread"),
    )


def adr_by_hotel_month(stg_bookings: DataFrame) -> DataFrame:
    """Average daily rate: net room revenue per room night of stayed bookings."""
    rows = stg_bookings.where(
        stayed() & F.col("hotel_name").isNotNull() & F.col("check_in_date").isNotNull()
        & F.col("net_revenue_idr").isNotNull() & (F.col("nights") > 0)
    )
    agg = rows.groupBy("hotel_name", year_month("check_in_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights").alias("room_nights"),
        exact_sum("net_revenue_idr").alias("revenue"),
    )
    return agg.withColumn("adr", safe_ratio("revenue", "room_nights"))


def cancellation_rate_by_hotel_month(stg_bookings: DataFrame) -> DataFrame:
    """Cancellation and no-show counts and rates per hotel and check-in month (NULLs are groups of their own)."""
    agg = stg_bookings.groupBy("hotel_name", year_month("check_in_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("booking_status") == "No Show").alias("no_show"),
    )
    return agg.withColumns({
        "cancel_rate": safe_ratio("cancelled", "bookings"),
        "no_show_rate": safe_ratio("no_show", "bookings"),
    })


def booking_lead_time_by_channel(stg_bookings: DataFrame) -> DataFrame:
    """Days between booking and check-in per channel: spread, exact median, share > 90."""
    rows = stg_bookings.where(F.col("check_in_date").isNotNull() & F.col("booking_created_at").isNotNull()).select(
        "channel", F.datediff("check_in_date", "booking_created_at").cast("long").alias("lead_days")
    )
    stats = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("lead_days").alias("min_lead"),
        F.max("lead_days").alias("max_lead"),
        F.avg("lead_days").alias("avg_lead"),
        F.count_if(F.col("lead_days") > 90).alias("__over"),
    )
    med = exact_median(rows, ["channel"], "lead_days", "median_lead")
    return stats.join(med, stats["channel"].eqNullSafe(med["channel"]), "left").select(
        stats["channel"], "bookings", "min_lead", "max_lead", "avg_lead", "median_lead",
        safe_ratio("__over", "bookings").alias("share_over_90"),
    )


def length_of_stay_histogram(stg_bookings: DataFrame) -> DataFrame:
    """Bookings per hotel and stay-length bucket (1-13 nights, 14 for longer, 0 for missing or invalid) with each bucket's share of the hotel."""
    nights = F.col("nights")
    bucket = F.when(nights.isNull() | (nights < 1), F.lit(0)).when(nights >= 14, F.lit(14)).otherwise(nights)
    agg = stg_bookings.groupBy("hotel_name", bucket.cast("long").alias("nights_bucket")).agg(F.count(F.lit(1)).alias("bookings"))
    return agg.withColumn("share", _share_within("bookings", "hotel_name"))


def channel_mix_by_month(stg_bookings: DataFrame) -> DataFrame:
    """Bookings per check-in month and channel, the channel's share of the month and its dense rank."""
    agg = stg_bookings.where(F.col("check_in_date").isNotNull()).groupBy(
        year_month("check_in_date").alias("year_month"), "channel"
    ).agg(F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("year_month").orderBy(F.col("bookings").desc())
    return agg.withColumns({
        "share": _share_within("bookings", "year_month"),
        "rank_in_month": F.dense_rank().over(w).cast("int"),
    })


def discount_leakage_by_source(stg_bookings: DataFrame) -> DataFrame:
    """Revenue given away as discounts per booking source: gross, net, their difference and the mean discount."""
    both = F.col("gross_revenue_idr").isNotNull() & F.col("net_revenue_idr").isNotNull()
    return stg_bookings.groupBy("booking_source").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(exact_sum("gross_revenue_idr"), F.lit(0.0)).alias("gross"),
        F.coalesce(exact_sum("net_revenue_idr"), F.lit(0.0)).alias("net"),
        F.coalesce(exact_sum(F.when(both, to_decimal("gross_revenue_idr") - to_decimal("net_revenue_idr"))), F.lit(0.0)).alias("discount_idr"),
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount_pct"),
    )


def currency_exposure(raw_bookings: DataFrame) -> DataFrame:
    """Booking revenue per original currency, how many totals were imputed, and each currency's share of gross IDR revenue."""
    s = stage_bookings(raw_bookings, extra=["TotalRevenue_IDR"])
    agg = s.groupBy("currency").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("raw_TotalRevenue_IDR").isNull()).alias("imputed"),
        F.coalesce(exact_sum("gross_revenue_idr"), F.lit(0.0)).alias("gross_idr"),
    )
    return agg.withColumn("share_gross", F.try_divide(F.col("gross_idr"), F.sum("gross_idr").over(Window.partitionBy(F.lit(1)))))


def occupying_stays(stg_bookings: DataFrame) -> DataFrame:
    """Bookings that take a room from check-in to the night before check-out."""
    return stg_bookings.where(
        F.col("booking_status").isin(*OCCUPYING_STATUSES) & F.col("hotel_name").isNotNull()
        & (F.col("check_out_date") > F.col("check_in_date")))


def room_nights_by_hotel_day(stg_bookings: DataFrame) -> DataFrame:
    """Rooms occupied, arrivals and room revenue per hotel and night; each stay occupies a
    room every night from check-in to the night before check-out."""
    stays = occupying_stays(stg_bookings).select(
        "hotel_name", "check_in_date", "check_out_date",
        (F.coalesce(F.col("net_revenue_idr"), F.lit(0.0)) / F.datediff("check_out_date", "check_in_date")).alias("nightly"),
    )
    nights = spread_over_days(stays, "check_in_date", "check_out_date", "stay_date")
    return nights.groupBy("hotel_name", "stay_date").agg(
        F.count(F.lit(1)).alias("rooms_occupied"),
        F.count_if(F.col("stay_date") == F.col("check_in_date")).alias("arrivals"),
        exact_sum("nightly").alias("room_revenue"),
    )


# A Monday; weeks are counted from here.
_FIRST_MONDAY = dt.date(1970, 1, 5)


def stays_by_hotel_week(stg_bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Occupied and available room nights, arrivals and length of stay per hotel and week.

    Stays and rooms are counted from their first and last days alone: a room that becomes occupied
    adds the days left of its week, and seven to every week after, until it is free again. So a
    stay costs two rows, however long it is.
    """
    stays = occupying_stays(stg_bookings).select("hotel_name", "check_in_date", "check_out_date")
    length = F.datediff("check_out_date", "check_in_date")
    none = F.lit(0)

    def events(rows: DataFrame, day: str, used: int, offered: int, arrivals=none, nights=none) -> DataFrame:
        return rows.where(F.col(day).isNotNull() & F.col("hotel_name").isNotNull()).select(
            "hotel_name", F.datediff(day, F.lit(_FIRST_MONDAY)).alias("day"), F.lit(used).alias("used"), F.lit(offered).alias("offered"),
            arrivals.alias("arrivals"), nights.alias("nights"))

    changes = (
        events(stays, "check_in_date", 1, 0, F.lit(1), length).unionByName(events(stays, "check_out_date", -1, 0))
        .unionByName(events(rooms, "first_night", 0, 1))
        .unionByName(events(rooms.withColumn("after", F.date_add("last_night", 1)), "after", 0, -1))
    )
    left = 7 - F.pmod("day", F.lit(7))  # days of the week from the event on
    weekly = changes.groupBy("hotel_name", F.floor(F.col("day") / 7).alias("week")).agg(
        F.sum("used").alias("used"), F.sum(F.col("used") * left).alias("used_now"), F.sum("offered").alias("offered"),
        F.sum(F.col("offered") * left).alias("offered_now"), F.sum("arrivals").alias("arrivals"), F.sum("nights").alias("nights"))
    earlier = Window.partitionBy("hotel_name").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: 7 * F.coalesce(F.sum(c).over(earlier), none)
    running = weekly.select(
        "hotel_name", "week", F.lead("week").over(Window.partitionBy("hotel_name").orderBy("week")).alias("next"),
        (before("used") + F.col("used_now")).alias("room_nights"), (before("offered") + F.col("offered_now")).alias("available_nights"),
        (before("used") + 7 * F.col("used")).alias("used_after"), (before("offered") + 7 * F.col("offered")).alias("offered_after"), "arrivals", "nights")
    # weeks without an event stay as the last event left them
    quiet = running.where((F.col("used_after") > 0) & (F.col("next") > F.col("week") + 1)).select(
        "hotel_name", F.explode(F.sequence(F.col("week") + 1, F.col("next") - 1)).alias("week"), F.col("used_after").alias("room_nights"),
        F.col("offered_after").alias("available_nights"), none.cast("long").alias("arrivals"), none.cast("long").alias("nights"))
    return running.select(*quiet.columns).unionByName(quiet).where(F.col("room_nights") > 0).select(
        "hotel_name", F.date_add(F.lit(_FIRST_MONDAY), (F.col("week") * 7).cast("int")).alias("week_start"), "room_nights", "available_nights",
        safe_ratio("room_nights", "available_nights").alias("occupancy"), "arrivals", safe_ratio("nights", "arrivals").alias("avg_stay"))


def booking_pace(stg_bookings: DataFrame, weeks: int = 12) -> DataFrame:
    """Room nights of each hotel and month that were booked ``weeks`` to zero weeks before the
    month began, beside those of all stays.

    A stay counts with its nights in each month it touches, so it costs a row a month, not a row
    a night. Stays without a creation date count among all nights only.
    """
    first_days = F.sequence(F.trunc("check_in_date", "month"), F.trunc(F.date_sub("check_out_date", 1), "month"), F.expr("interval 1 month"))
    stays = occupying_stays(stg_bookings).select(
        "hotel_name", "check_in_date", "check_out_date", "booking_created_at", F.explode(first_days).alias("stay_month"))
    nights = F.datediff(F.least("check_out_date", F.add_months("stay_month", 1)), F.greatest("check_in_date", "stay_month"))
    days_before = F.datediff("stay_month", "booking_created_at")
    months = stays.groupBy("hotel_name", "stay_month").agg(
        F.sum(nights).alias("final_nights"),
        F.array(*[F.sum(F.when(days_before >= 7 * w, nights).otherwise(0)) for w in range(weeks + 1)]).alias("booked"))
    return months.select("hotel_name", "stay_month", "final_nights", F.posexplode("booked").alias("weeks_before", "on_books")).select(
        "hotel_name", "stay_month", "weeks_before", "on_books", "final_nights", safe_ratio("on_books", "final_nights").alias("share"))


def guest_trips(stg_bookings: DataFrame) -> DataFrame:
    """Stays of a guest that follow on each other without a day between, joined into trips with
    the hotels in the order visited.

    Where a trip begins is found from one row per guest and arrival day, so an account that books
    for very many guests costs no more rows than the calendar has days.
    """
    stays = occupying_stays(stg_bookings).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "check_in_date", "check_out_date", "hotel_name").distinct()
    days = stays.groupBy("customer_id", "check_in_date").agg(F.max("check_out_date").alias("until"))
    by_day = Window.partitionBy("customer_id").orderBy("check_in_date")
    before = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.select("customer_id", "check_in_date", F.when(before.isNull() | (F.col("check_in_date") > before), F.col("check_in_date")).alias("start"))
    trips = starts.select("customer_id", "check_in_date", F.last("start", ignorenulls=True).over(by_day).alias("trip_start"))
    visits = F.array_sort(F.collect_list(F.struct("check_in_date", "check_out_date", "hotel_name")))
    joined = stays.join(trips, ["customer_id", "check_in_date"]).groupBy("customer_id", "trip_start").agg(
        F.max("check_out_date").alias("trip_end"), F.transform(visits, lambda v: v.hotel_name).alias("names"))
    moves = joined.withColumn("route", F.filter("names", lambda name, i: (i == 0) | (name != F.get("names", i - 1))))
    return moves.select("customer_id", "trip_start", "trip_end", "route", F.size(F.array_distinct("route")).cast("long").alias("hotels"))


def infer_exchange_rates(raw_bookings: DataFrame) -> DataFrame:
    """Rate to IDR per currency: the exact median of recorded IDR total / (rate x nights)."""
    cur = upper_code("Currency")
    rows = raw_bookings.where(
        F.col("TotalRevenue_IDR").isNotNull() & F.col("RatePerNight").isNotNull() & F.col("nights").isNotNull()
        & (F.col("RatePerNight") > 0) & (F.col("nights") > 0)
    ).select(cur.alias("currency"), (F.col("TotalRevenue_IDR") / (F.col("RatePerNight") * F.col("nights"))).alias("ratio")).where(
        F.col("currency").isNotNull() & (F.col("currency") != "")
    )
    med = exact_median(rows, ["currency"], "ratio", "rate_to_idr")
    joined = rows.join(med, "currency")
    return joined.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("rate_to_idr").alias("rate_to_idr"),
        F.avg((F.abs(F.col("ratio") - F.col("rate_to_idr")) <= F.lit(0.01) * F.abs(F.col("rate_to_idr"))).cast("double")).alias("consistent_share"),
    )


def approx_distinct_guests_by_hotel_month(stg_bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact booking count and a HyperLogLog++ estimate of distinct guests per hotel and month."""
    return stg_bookings.groupBy("hotel_name", year_month("check_in_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_guests"),
    )


FX_CURRENCIES = ("USD", "SGD", "AUD", "EUR")


def bookings_fx_asof_revenue(stg_bookings: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Revalue foreign-currency bookings at the daily rate in force on their creation date
    (the latest rate dated on or before it).

    The daily table ends with the last rate; later bookings look up that day, so it never
    outgrows the span of the rates."""
    last = fx_rates.agg(F.max("rate_date")).first()[0]
    rows = stg_bookings.where(
        F.col("currency").isin(*FX_CURRENCIES) & F.col("rate_per_night").isNotNull()
        & F.col("nights").isNotNull() & F.col("booking_created_at").isNotNull()
    )
    lookup = dense_asof_table(fx_rates, "currency", "rate_date", "rate_to_idr", F.lit(last).cast("date"))
    asked = F.least(rows["booking_created_at"], F.lit(last).cast("date"))
    joined = rows.join(lookup, (rows["currency"] == lookup["currency"]) & (asked == lookup["day"]), "left")
    return joined.select(
        "booking_id", rows["currency"], "booking_created_at", "rate_date",
        F.col("value").alias("fx_rate"),
        (F.col("rate_per_night").cast("double") * F.col("nights") * F.col("value")).alias("gross_at_daily_rate"),
        F.col("gross_revenue_idr").alias("gross_recorded"),
    )
