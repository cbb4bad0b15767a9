"""Guest analytics: lifetime value, top guests, loyalty mix, nationality revenue, duplicate
and invalid profiles, identity clusters and customer history (type 2)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY, money_sum, to_decimal
from starmart.functions.text import blank_to_null, normalize_email, title_case, trim_text
from starmart.operators.dedupe import keep_first
from starmart.operators.graph import connected_components
from starmart.plans import vocabulary as V
from starmart.plans.marts import best_customer_profiles, profile_ranking
from starmart.plans.reports import stayed
from starmart.session import ensure_checkpoint_dir
from starmart.sources.parts import digest, updated

# Surrogate key of the guest member (MD5 of its id text).
GUEST_KEY = hashlib.md5(V.GUEST_ID.encode()).hexdigest()


def _share(count: str, *partition: str) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1))
    return F.try_divide(F.col(count).cast("double"), F.sum(count).over(w).cast("double"))


def _real_customers(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.where(F.col("customer_key") != GUEST_KEY)


def guest_lifetime_value(dim_customer: DataFrame, fact_bookings: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Stayed bookings, room revenue, F&B revenue and their total per known customer."""
    rooms = fact_bookings.where(stayed()).groupBy("customer_key").agg(
        F.count_distinct("booking_id").alias("bookings"),
        money_sum("net_revenue_idr").alias("room"),
    )
    fb = fact_pos.groupBy("customer_key").agg(money_sum("total_amount").alias("fb"))
    out = _real_customers(dim_customer).select("customer_key", "customer_id").join(rooms, "customer_key", "left").join(fb, "customer_key", "left")
    room = F.coalesce(F.col("room"), F.lit(0).cast(MONEY))
    fbv = F.coalesce(F.col("fb"), F.lit(0).cast(MONEY))
    return out.select(
        "customer_id",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
        room.cast("double").alias("room_revenue"),
        fbv.cast("double").alias("fb_revenue"),
        (room + fbv).cast("double").alias("total_value"),
    )


def top_guests_per_hotel(dim_customer: DataFrame, dim_hotel: DataFrame, fact_bookings: DataFrame,
                         fact_pos: DataFrame, top: int = 10) -> DataFrame:
    """Per hotel, the known guests ranked by room plus F&B revenue there (rank <= top, ties
    share a rank, so more rows may appear)."""
    keys = ["hotel_key", "customer_key"]
    amounts = fact_bookings.where(stayed()).select(*keys, to_decimal("net_revenue_idr").alias("amount")).unionByName(
        fact_pos.select(*keys, F.col("total_amount").alias("amount"))
    )
    value = amounts.where(F.col("customer_key") != GUEST_KEY).groupBy(*keys).agg(
        F.coalesce(money_sum("amount"), F.lit(0)).alias("value")
    ).where(F.col("value") > 0)
    named = value.join(dim_hotel.select("hotel_key", "hotel_name"), "hotel_key").join(
        _real_customers(dim_customer).select("customer_key", "customer_id"), "customer_key"
    )
    w = Window.partitionBy("hotel_name").orderBy(F.col("value").desc())
    return named.select("hotel_name", "customer_id", F.col("value").cast("double").alias("value"),
                        F.rank().over(w).cast("int").alias("rank")).where(F.col("rank") <= top)


def loyalty_tier_distribution(dim_customer: DataFrame) -> DataFrame:
    """Customers per loyalty tier within each nationality, with the tier's share of the nationality."""
    agg = _real_customers(dim_customer).groupBy("nationality", "loyalty_tier").agg(F.count(F.lit(1)).alias("customers"))
    return agg.withColumn("share", _share("customers", "nationality"))


def nationality_revenue_share(fact_bookings: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net booking revenue by guest nationality; guest-key bookings have no nationality."""
    nat = _real_customers(dim_customer).select("customer_key", "nationality")
    per_guest = fact_bookings.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("bookings"), money_sum("net_revenue_idr").alias("net"))
    agg = per_guest.join(nat, "customer_key", "left").groupBy("nationality").agg(
        F.sum("bookings").alias("bookings"),
        F.coalesce(money_sum("net"), F.lit(0).cast(MONEY)).alias("net"),
    )
    return agg.select(
        "nationality", "bookings", F.col("net").cast("double").alias("net_revenue"),
        F.try_divide(F.col("net").cast("double"), F.sum("net").over(Window.partitionBy(F.lit(1))).cast("double")).alias("share"),
    )


def customer_duplicate_profiles(stg_customers: DataFrame) -> DataFrame:
    """Customer ids with more than one profile, and which email and tier won."""
    ids = stg_customers.where(F.col("customer_id").isNotNull())
    counts = ids.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_distinct("email").alias("distinct_emails")
    ).where(F.col("profiles") > 1)
    winners = best_customer_profiles(ids).select(
        "customer_id", F.col("email").alias("winning_email"),
        F.coalesce(F.col("loyalty_tier"), F.lit(V.DEFAULT_TIER)).alias("winning_tier"),
    )
    return counts.join(winners, "customer_id").select(
        "customer_id", "profiles", "distinct_emails", "winning_email", "winning_tier"
    )


def invalid_email_customers(stg_customers: DataFrame) -> DataFrame:
    """Distinct (customer, cleaned e-mail) pairs whose e-mail fails validation, with the first reason that applies."""
    e = F.col("email")
    reason = (
        F.when(e.isNull() | (e == ""), F.lit("missing"))
        .when(~e.contains("@"), F.lit("no_at"))
        .when(F.size(F.split(e, "@", -1)) > 2, F.lit("many_at"))
        .when(~F.substring_index(e, "@", -1).contains("."), F.lit("no_domain_dot"))
        .otherwise(F.lit("other"))
    )
    return stg_customers.where(~F.col("is_email_valid")).select("customer_id", "email").distinct().withColumn("reason", reason)


def customer_identity_clusters(stg_customers: DataFrame, min_phone_digits: int = 8) -> DataFrame:
    """Group customer ids sharing a valid email or a phone number (>= 8 digits) into
    identities, transitively; cluster_id is the smallest id of the identity."""
    ids = stg_customers.where(F.col("customer_id").isNotNull())
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    links = ids.where(F.col("is_email_valid")).select("customer_id", F.concat(F.lit("e:"), F.col("email")).alias("link")).unionByName(
        ids.where(F.length(digits) >= min_phone_digits).select("customer_id", F.concat(F.lit("p:"), digits).alias("link"))
    )
    comps = connected_components(ids.select("customer_id"), links, node="customer_id", link="link")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def customer_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Type 2 history of (email, city, loyalty tier) from monthly customer extracts."""
    clean = snapshots.select(
        trim_text("customer_id").alias("customer_id"),
        F.col("snapshot_date"),
        normalize_email("email").alias("email"),
        blank_to_null("city").alias("city"),
        title_case("loyalty_tier").alias("loyalty_tier"),
    ).distinct()
    # One row per customer and month: the greatest by the other columns.
    w_pick = Window.partitionBy("customer_id", "snapshot_date").orderBy(
        F.col("email").desc_nulls_last(), F.col("city").desc_nulls_last(), F.col("loyalty_tier").desc_nulls_last()
    )
    one = clean.withColumn("__rn", F.row_number().over(w_pick)).where("__rn = 1").drop("__rn")
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    prev_same = (
        F.lag("email").over(w).eqNullSafe(F.col("email"))
        & F.lag("city").over(w).eqNullSafe(F.col("city"))
        & F.lag("loyalty_tier").over(w).eqNullSafe(F.col("loyalty_tier"))
    )
    first = F.row_number().over(w) == 1
    flagged = one.withColumn("__new", (first | ~prev_same).cast("int"))
    versioned = flagged.withColumn("version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    starts = versioned.where(F.col("__new") == 1).select(
        "customer_id", "version", "email", "city", "loyalty_tier", F.col("snapshot_date").alias("valid_from")
    )
    wv = Window.partitionBy("customer_id").orderBy("version")
    return starts.withColumn("valid_to", F.lead("valid_from").over(wv)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def revenue_by_tier_at_booking(stg_bookings: DataFrame, history: DataFrame) -> DataFrame:
    """Bookings and net revenue by the loyalty tier that guests held on the day they booked, beside
    the tier they hold now; NULL where ``history`` (type 2 versions) doesn't say.

    Bookings are summed per guest and day before they meet the guest's few versions, so a guest with
    very many bookings costs a row a day, and no version is spread over its days.
    """
    versions = history.groupBy("customer_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "loyalty_tier")).alias("versions"),
        F.max(F.when(F.col("is_current"), F.col("loyalty_tier"))).alias("tier_now"),
    )
    day = F.col("booking_created_at")
    in_force = F.filter("versions", lambda v: (v.valid_from <= day) & (v.valid_to.isNull() | (v.valid_to > day)))
    daily = stg_bookings.groupBy("customer_id", "booking_created_at").agg(F.count("*").alias("n"), money_sum("net_revenue_idr").alias("net"))
    return daily.join(versions, "customer_id", "left").groupBy(F.get(in_force, F.lit(0))["loyalty_tier"].alias("tier_at_booking"), "tier_now").agg(
        F.sum("n").alias("bookings"), F.coalesce(money_sum("net"), F.lit(0).cast(MONEY)).cast("double").alias("net_revenue"))


def guest_groups(stg_customers: DataFrame, contacts: DataFrame, most_guests: int = 10) -> DataFrame:
    """``customer_id, guest_id``: ids that share an e-mail or a phone number, also through others,
    belong to one guest, named by the smallest id.

    Details come from the profiles and from ``contacts``. One that more than ``most_guests`` ids give
    is a placeholder and links nobody.
    """
    ids = stg_customers.where(F.col("customer_id").isNotNull())
    guests = ids.select("customer_id").distinct()
    profiles = ids.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")), F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("d"))
    given = contacts.select(trim_text("customer_id").alias("customer_id"), F.struct("kind", "value").alias("d")).join(guests, "customer_id", "left_semi")
    value = F.when(F.col("d.kind") == "email", normalize_email("d.value")).when(F.col("d.kind") == "phone", F.regexp_replace("d.value", "[^0-9]", ""))
    details = profiles.unionByName(given).select("customer_id", "d.kind", value.alias("value")).where(F.col("value") != "").distinct()
    personal = details.groupBy("kind", "value").agg(F.count("*").alias("n")).where(F.col("n").between(2, most_guests))
    links = details.join(personal, ["kind", "value"]).select("customer_id", F.concat_ws(":", "kind", "value").alias("link"))
    ensure_checkpoint_dir(links.sparkSession)
    return connected_components(guests, links.checkpoint(), "customer_id", "link").withColumnRenamed("component", "guest_id")


def merged_guests(stg_customers: DataFrame, stg_bookings: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per guest of ``groups`` (``guest_id`` of each ``customer_id``): the best whole profile
    of all its ids, and their stays."""
    ties = ["customer_id", "full_name", "phone", "city", "nationality", "loyalty_tier"]
    best = keep_first(stg_customers.join(groups, "customer_id"), ["guest_id"], [*profile_ranking(), *ties])
    members = groups.groupBy("guest_id").agg(F.count("*").alias("member_ids"))
    stays = stg_bookings.where(stayed()).join(groups, "customer_id").groupBy("guest_id").agg(
        F.count_distinct("booking_id").alias("bookings"), money_sum("net_revenue_idr").alias("room_revenue"))
    return best.join(members, "guest_id").join(stays, "guest_id", "left").select(
        "guest_id", "member_ids", "full_name", "email", "phone", "city", "nationality",
        F.coalesce("loyalty_tier", F.lit(V.DEFAULT_TIER)).alias("loyalty_tier"), F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("room_revenue", F.lit(0).cast(MONEY)).cast("double").alias("room_revenue"))


def guest_activity(stg_bookings: DataFrame, stg_pos: DataFrame) -> DataFrame:
    """``hotel_name, data_day, customer_id``: who checked in or bought something at a hotel on a day."""
    rows = stg_bookings.where(stayed()).select("hotel_name", F.col("check_in_date").alias("data_day"), "customer_id").unionByName(
        stg_pos.select("hotel_name", F.col("transaction_date").alias("data_day"), "customer_id"))
    return rows.dropna().where(F.col("hotel_name") != V.UNKNOWN_MEMBER)


def daily_guest_sketches(activity: DataFrame, root: str, precision: int = 14) -> DataFrame:
    """``hotel_name, data_day, guests``: a distinct-count sketch of each hotel and day, stored under
    ``root``. Only days whose guests have changed are summarised again. With 2^``precision``
    registers, estimates are off by 0.8% on average, and small counts are exact."""
    days = activity.distinct().groupBy("data_day").agg(digest(activity.columns).alias("digest"))
    return updated(root, days, lambda changed: activity.join(changed, "data_day", "left_semi").groupBy("hotel_name", "data_day").agg(
        F.hll_sketch_agg("customer_id", F.lit(precision)).alias("guests")))


def active_guests_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated guests per hotel and day, month and year, from daily sketches alone."""
    period = F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), F.trunc("data_day", name).alias("period_start")) if name != "day"
        else F.struct(F.lit(name).alias("period"), F.col("data_day").alias("period_start")) for name in ("day", "month", "year")])).alias("p")
    return sketches.select("hotel_name", "guests", period).groupBy("hotel_name", "p.period", "p.period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests"))


def guest_hotel_revenue(fact_bookings: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Stayed bookings and point-of-sale lines of each guest at each hotel, with their revenue. Over
    facts stored in buckets by customer and hotel, it needs no shuffle."""
    keys = ["customer_key", "hotel_key"]
    rooms = fact_bookings.where(stayed()).groupBy(*keys).agg(F.count("*").alias("bookings"), money_sum("net_revenue_idr").alias("room_revenue"))
    pos = fact_pos.groupBy(*keys).agg(F.count("*").alias("pos_lines"), money_sum("total_amount").alias("fb_revenue"))
    none = F.lit(0).cast(MONEY)
    return rooms.join(pos, keys, "full").select(
        *keys, F.coalesce("bookings", F.lit(0)).alias("bookings"), F.coalesce("room_revenue", none).alias("room_revenue"),
        F.coalesce("pos_lines", F.lit(0)).alias("pos_lines"), F.coalesce("fb_revenue", none).alias("fb_revenue"))
