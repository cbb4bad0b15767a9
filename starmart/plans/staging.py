"""Staging: clean each raw feed into typed, standardised rows.

Bookings, customers and marketing keep every raw row; point-of-sale lines are first
deduplicated per raw transaction id. Every function is a lazy ``DataFrame -> DataFrame``
projection (plus one window for POS), so Catalyst prunes unused columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_by_shape, parse_iso_date, repair_end_date
from starmart.functions.numbers import MONEY, divide_money, parse_money, times_quantity, to_decimal
from starmart.functions.text import (
    blank_to_null,
    email_is_valid,
    initcap_words,
    lookup_value,
    match_key,
    normalize_boolean,
    normalize_email,
    title_case,
    trim_text,
    upper_code,
)
from starmart.operators.dedupe import keep_first_by_id
from starmart.plans import vocabulary as V

RAW_POS_COLUMNS = [
    "pos_transaction_id", "outlet_name", "hotel_name", "transaction_date", "customer_id", "item_name",
    "category", "quantity", "unit_price", "total_amount", "payment_method", "staff_id",
]


def booking_status(c) -> Column:
    """Canonical booking status of a raw spelling; anything unlisted (NULL too) is Unknown."""
    return F.coalesce(lookup_value(match_key(c), V.BOOKING_STATUS), F.lit(V.UNKNOWN_STATUS))


def fx_rate(currency: Column) -> Column:
    """Fixed rate to IDR of a cleaned currency code; unlisted or NULL codes are 1."""
    return F.coalesce(lookup_value(currency, V.FX_TO_IDR).cast("double"), F.lit(1.0))


def gross_revenue(total_idr: Column, rate: Column, nights: Column, fx: Column) -> Column:
    """Recorded IDR total, else nightly rate x nights x rate to IDR (double)."""
    return F.coalesce(total_idr.cast("double"), times_quantity(rate, nights).cast("double") * fx)


def net_revenue(gross: Column, discount: Column) -> Column:
    """Gross x (1 - discount); a NULL discount counts as 0."""
    return gross * (F.lit(1.0) - F.coalesce(discount.cast("double"), F.lit(0.0)))


def normalize_item_name(item) -> Column:
    """Canonical item name: alias of the lower-cased trimmed text, else the trimmed text
    title-cased; NULL and '' pass through."""
    return F.coalesce(lookup_value(match_key(item), V.ITEM_ALIASES), initcap_words(item))


def normalize_payment_method(method) -> Column:
    """Canonical payment method: vocabulary, else title-cased trimmed text, NULL to Unknown."""
    return F.coalesce(lookup_value(match_key(method), V.PAYMENT_METHODS), initcap_words(method), F.lit(V.DEFAULT_PAYMENT))


def infer_hotel_from_outlet(outlet: Column, hotel) -> Column:
    """Hotel of a trimmed outlet name (exact case), else the non-blank raw hotel, else Unknown.
    The outlet mapping wins over a present raw value."""
    return F.coalesce(lookup_value(outlet, V.OUTLET_HOTEL), blank_to_null(hotel), F.lit(V.UNKNOWN_MEMBER))


def infer_category_from_item(item: Column, category: Column) -> Column:
    """Category of a cleaned item name, else the non-blank raw category, else Other."""
    return F.coalesce(lookup_value(item, V.ITEM_CATEGORY), category, F.lit(V.DEFAULT_CATEGORY))


def impute_line_total(total, quantity, price) -> Column:
    """The parsed total; if NULL, quantity x raw unit price."""
    return F.coalesce(total, times_quantity(price, quantity)).cast(MONEY)


def impute_unit_price(price, total, quantity) -> Column:
    """The raw unit price; if NULL, parsed total / quantity (NULL when quantity is 0)."""
    return F.coalesce(price, divide_money(total, quantity)).cast(MONEY)


def stage_customers(raw: DataFrame) -> DataFrame:
    email = normalize_email("email")
    staged = raw.select(
        trim_text("customer_id").alias("customer_id"),
        trim_text("full_name").alias("full_name"),
        email.alias("email"),
        blank_to_null("phone").alias("phone"),
        blank_to_null("city").alias("city"),
        blank_to_null("nationality").alias("nationality"),
        title_case("loyalty_tier").alias("loyalty_tier"),
        parse_iso_date("joined_date").alias("joined_date"),
    )
    return staged.withColumn("is_email_valid", email_is_valid("email"))


def stage_bookings(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean raw bookings; ``extra`` raw columns are carried along as ``raw_<name>``."""
    carried = [f"raw_{c}" for c in (extra or [])]
    formatted = raw.select(
        trim_text("BookingID").alias("booking_id"),
        trim_text("hotel_name").alias("hotel_name"),
        title_case("RoomType").alias("room_type"),
        trim_text("customer_id").alias("customer_id"),
        blank_to_null("CustomerName").alias("customer_name"),
        normalize_email("customer_email").alias("customer_email"),
        parse_iso_date("CheckInDate").alias("check_in_date"),
        parse_iso_date("check_out_date").alias("check_out_raw"),
        F.col("nights"),
        booking_status("booking_status").alias("booking_status"),
        title_case("channel").alias("channel"),
        title_case("BookingSource").alias("booking_source"),
        to_decimal("RatePerNight").alias("rate_per_night"),
        upper_code("Currency").alias("currency"),
        to_decimal("discount_pct").alias("discount_pct"),
        normalize_boolean("is_loyalty_member").alias("is_loyalty_member"),
        parse_iso_date("created_at").alias("booking_created_at"),
        F.col("TotalRevenue_IDR").alias("total_revenue_raw"),
        *[F.col(c).alias(f"raw_{c}") for c in (extra or [])],
    )
    gross = gross_revenue(F.col("total_revenue_raw"), F.col("rate_per_night"), F.col("nights"), fx_rate(F.col("currency")))
    with_gross = formatted.withColumn("gross_revenue_idr", gross)
    return with_gross.select(
        "booking_id", "hotel_name", "room_type", "customer_id", "customer_name", "customer_email",
        "check_in_date",
        repair_end_date("check_in_date", "check_out_raw", "nights").alias("check_out_date"),
        "nights", "booking_status", "channel", "booking_source", "rate_per_night", "currency",
        "discount_pct", "is_loyalty_member", "booking_created_at", "gross_revenue_idr",
        net_revenue(F.col("gross_revenue_idr"), F.col("discount_pct")).alias("net_revenue_idr"),
        *carried,
    )


def dedupe_pos(raw: DataFrame) -> DataFrame:
    """One raw row per exact (untrimmed) transaction id: the greatest raw date text
    (binary order, NULL last), ties broken by the other columns ascending."""
    return keep_first_by_id(raw, "pos_transaction_id", [F.col("transaction_date").desc_nulls_last()])


def clean_pos(deduped: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean deduplicated raw POS rows (the per-row part of ``stage_pos_transactions``)."""
    outlet = trim_text("outlet_name")
    first = deduped.select(
        trim_text("pos_transaction_id").alias("pos_transaction_id"),
        outlet.alias("outlet_name"),
        infer_hotel_from_outlet(outlet, "hotel_name").alias("hotel_name"),
        parse_by_shape("transaction_date", V.POS_DATE_SHAPES).alias("transaction_date"),
        trim_text("customer_id").alias("customer_id"),
        normalize_item_name("item_name").alias("item_name"),
        blank_to_null("category").alias("category_raw"),
        F.col("quantity"),
        normalize_payment_method("payment_method").alias("payment_method"),
        trim_text("staff_id").alias("staff_id"),
        parse_money("total_amount").alias("total_raw"),
        to_decimal("unit_price").alias("price_raw"),
        *[F.col(c) for c in (extra or [])],
    )
    return first.select(
        "pos_transaction_id", "outlet_name", "hotel_name", "transaction_date", "customer_id", "item_name",
        infer_category_from_item(F.col("item_name"), F.col("category_raw")).alias("category"),
        "quantity", "payment_method", "staff_id",
        impute_line_total(F.col("total_raw"), "quantity", "price_raw").alias("total_amount"),
        impute_unit_price(F.col("price_raw"), "total_raw", "quantity").alias("unit_price"),
        *(extra or []),
    )


def stage_pos_transactions(raw: DataFrame) -> DataFrame:
    # Other columns would come last among the tie-breakers, where they can't change a staged row.
    return clean_pos(dedupe_pos(raw.select(*RAW_POS_COLUMNS)))


def stage_marketing_performance(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("row_id"),
        upper_code("campaign_name").alias("campaign_name"),
        title_case("Platform").alias("platform"),
        trim_text("hotel").alias("hotel_name"),
        parse_iso_date("Date").alias("campaign_date"),
        F.col("impressions"),
        F.col("clicks"),
        F.coalesce(to_decimal("spend_idr"), F.lit(0).cast(MONEY)).alias("spend_idr"),
        F.col("conversions"),
        F.col("bookings_generated"),
        to_decimal("Revenue_Generated_IDR").alias("revenue_generated_idr"),
        blank_to_null("ad_creative_id").alias("ad_creative_id"),
        title_case("target_audience").alias("target_audience"),
    )
