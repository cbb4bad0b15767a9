"""The mart build: raw feeds -> staged tables -> five dimensions -> three facts, plus the
47 declared data checks and a quality gate between the layers.

``lazy_mart`` gives all twelve tables as lazy DataFrames (for callers that do not need the
stored copy). ``build_mart`` writes them, layer by layer, each table replaced in full and
read back before the next layer uses it: that cuts the lineage, lets the optimizer size
dimension joins from file statistics, and makes a rerun after a failure rebuild the same
tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE, Check, check_counts
from starmart.plans import marts as M
from starmart.plans.staging import (
    stage_bookings,
    stage_customers,
    stage_marketing_performance,
    stage_pos_transactions,
)
from starmart.session import ensure_checkpoint_dir
from starmart.sources.tables import (
    files_fingerprint,
    latest_run,
    mark_complete,
    new_run,
    publish_table,
    read_input,
    read_table,
    table_path,
    write_table,
)

RAW_TABLES = ["raw_bookings", "raw_customers", "raw_pos_transactions", "raw_marketing_performance"]

STAGED: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stg_customers": ("raw_customers", stage_customers),
    "stg_bookings": ("raw_bookings", stage_bookings),
    "stg_pos_transactions": ("raw_pos_transactions", stage_pos_transactions),
    "stg_marketing_performance": ("raw_marketing_performance", stage_marketing_performance),
}

MART_TABLES = M.DIMENSIONS + M.FACTS

# Tables each mart table is built from.
UPSTREAM: dict[str, list[str]] = {
    "dim_customer": ["stg_customers"],
    "dim_hotel": ["stg_bookings", "stg_pos_transactions", "stg_marketing_performance"],
    "dim_date": [],
    "dim_product": ["stg_pos_transactions"],
    "dim_campaign": ["stg_marketing_performance"],
    "fact_bookings": ["stg_bookings", "dim_customer", "dim_hotel", "dim_date"],
    "fact_pos_transactions": ["stg_pos_transactions", "dim_date", "dim_customer", "dim_hotel", "dim_product"],
    "fact_marketing_daily": ["stg_marketing_performance", "dim_campaign", "dim_hotel", "dim_date"],
}

# Identifying column of each table, used when listing violating rows.
ROW_ID = {
    "stg_customers": "customer_id",
    "stg_bookings": "booking_id",
    "stg_pos_transactions": "pos_transaction_id",
    "stg_marketing_performance": "row_id",
    "dim_customer": "customer_key",
    "dim_hotel": "hotel_key",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_campaign": "campaign_key",
    "fact_bookings": "booking_key",
    "fact_pos_transactions": "pos_transaction_key",
    "fact_marketing_daily": "marketing_key",
}


def _declared_checks() -> list[Check]:
    checks = [
        Check("stg_customers", "customer_id", NOT_NULL),
        Check("stg_bookings", "booking_id", UNIQUE),
        Check("stg_bookings", "booking_id", NOT_NULL),
        Check("stg_pos_transactions", "pos_transaction_id", UNIQUE),
        Check("stg_pos_transactions", "pos_transaction_id", NOT_NULL),
        Check("stg_marketing_performance", "row_id", UNIQUE),
        Check("stg_marketing_performance", "row_id", NOT_NULL),
    ]
    for dim, key in [("dim_customer", "customer_key"), ("dim_hotel", "hotel_key"), ("dim_date", "date_key"),
                     ("dim_product", "product_key"), ("dim_campaign", "campaign_key")]:
        checks += [Check(dim, key, UNIQUE), Check(dim, key, NOT_NULL)]
    facts = {
        "fact_bookings": ("booking_key", [("customer_key", "dim_customer", "customer_key"),
                                          ("hotel_key", "dim_hotel", "hotel_key"),
                                          ("check_in_date_key", "dim_date", "date_key"),
                                          ("check_out_date_key", "dim_date", "date_key"),
                                          ("booking_created_date_key", "dim_date", "date_key")]),
        "fact_pos_transactions": ("pos_transaction_key", [("customer_key", "dim_customer", "customer_key"),
                                                          ("hotel_key", "dim_hotel", "hotel_key"),
                                                          ("date_key", "dim_date", "date_key"),
                                                          ("product_key", "dim_product", "product_key")]),
        "fact_marketing_daily": ("marketing_key", [("campaign_key", "dim_campaign", "campaign_key"),
                                                   ("hotel_key", "dim_hotel", "hotel_key"),
                                                   ("date_key", "dim_date", "date_key")]),
    }
    for fact, (key, refs) in facts.items():
        checks += [Check(fact, key, UNIQUE), Check(fact, key, NOT_NULL)]
        for col, parent, field in refs:
            checks += [Check(fact, col, NOT_NULL), Check(fact, col, RELATIONSHIPS, parent, field)]
    return checks


# The 47 declared checks: 24 not-null, 11 unique and 12 relationship checks.
CHECKS: list[Check] = _declared_checks()


def read_raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, raw_dir, name) for name in RAW_TABLES}


def build_table(spark: SparkSession, name: str, tables: Mapping[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Lazy DataFrame of one mart table from its upstream tables."""
    t = tables
    if name == "dim_customer":
        return M.dim_customer(t["stg_customers"], run_ts)
    if name == "dim_hotel":
        return M.dim_hotel(t["stg_bookings"], t["stg_pos_transactions"], t["stg_marketing_performance"], run_ts)
    if name == "dim_date":
        return M.dim_date(spark, run_ts)
    if name == "dim_product":
        return M.dim_product(t["stg_pos_transactions"], run_ts)
    if name == "dim_campaign":
        return M.dim_campaign(t["stg_marketing_performance"], run_ts)
    if name == "fact_bookings":
        return M.fact_bookings(t["stg_bookings"], t["dim_customer"], t["dim_hotel"], t["dim_date"], run_ts)
    if name == "fact_pos_transactions":
        return M.fact_pos_transactions(t["stg_pos_transactions"], t["dim_date"], t["dim_customer"],
                                       t["dim_hotel"], t["dim_product"], run_ts)
    if name == "fact_marketing_daily":
        return M.fact_marketing_daily(t["stg_marketing_performance"], t["dim_campaign"], t["dim_hotel"],
                                      t["dim_date"], run_ts)
    raise KeyError(name)


def stage_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {stg: fn(raw[src]) for stg, (src, fn) in STAGED.items()}


def lazy_mart(spark: SparkSession, raw: Mapping[str, DataFrame], run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All staged and mart tables as lazy DataFrames (nothing is written)."""
    run_ts = run_ts or now_utc()
    tables = stage_all(raw)
    for name in MART_TABLES:
        tables[name] = build_table(spark, name, tables, run_ts)
    return tables


class MartOnDemand(dict):
    """Staged and mart tables by name, each built when it is first asked for, with those that it
    needs. They are kept as Parquet in the session's checkpoint folder, where no other job sees
    them: reports read only the columns that they use, and joins know the tables' sizes."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame], run_ts: dt.datetime):
        super().__init__()
        self.spark, self.raw, self.run_ts = spark, raw, run_ts
        self.root = table_path(ensure_checkpoint_dir(spark), "mart-" + new_run())

    def __missing__(self, name: str) -> DataFrame:
        if name in STAGED:
            source, stage = STAGED[name]
            table = stage(self.raw[source])
        else:
            table = build_table(self.spark, name, self, self.run_ts)
        self[name] = _write_read(self.spark, table, self.root, name)
        return self[name]

    def composed(self, name: str) -> DataFrame:
        """A mart table for a job that reads it only once: not stored, so that just the columns in use
        are built. The tables that it needs are stored."""
        return build_table(self.spark, name, self, self.run_ts)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def upstream_closure(name: str) -> set[str]:
    seen: set[str] = set()
    stack = list(UPSTREAM.get(name, []))
    while stack:
        t = stack.pop()
        if t not in seen:
            seen.add(t)
            stack.extend(UPSTREAM.get(t, []))
    return seen


def _write_read(spark: SparkSession, df: DataFrame, target: str, name: str) -> DataFrame:
    write_table(df, target, name)
    return read_table(spark, target, name)


# Independent tables of one layer are written by concurrent Spark jobs from this many
# threads, so small tables do not wait for each other and the cluster stays busy.
BUILD_THREADS = 4


def _publish_layer(frames: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Publish several independent tables concurrently; returns them read back."""
    with ThreadPoolExecutor(max_workers=BUILD_THREADS) as pool:
        futures = {name: pool.submit(publish_table, df, root, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_mart(spark: SparkSession, raw: Mapping[str, DataFrame], target: str,
               run_ts: dt.datetime | None = None, staged: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild every staged and mart table under ``target``; one row per mart table with its
    row count (taken from the written files). Feeds given as ``staged`` are used as they are, and
    not stored.

    Each table is written by its own Spark job as soon as the tables it is built from are
    written (``UPSTREAM``), so independent branches (the calendar, customers, campaigns)
    do not wait for the largest feed's staging.
    """
    run_ts = run_ts or now_utc()
    given = staged or {}
    staged = {} if staged else stage_all(raw)
    futures: dict = {}

    def build_after(name: str) -> DataFrame:
        inputs = {up: given[up] if up in given else futures[up].result() for up in UPSTREAM[name]}
        return _write_read(spark, build_table(spark, name, inputs, run_ts), target, name)

    # One thread per table: a table's thread waits for its inputs, so every table must be
    # able to start.
    with ThreadPoolExecutor(max_workers=len(staged) + len(MART_TABLES)) as pool:
        for stg, df in staged.items():
            futures[stg] = pool.submit(_write_read, spark, df, target, stg)
        for name in MART_TABLES:
            futures[name] = pool.submit(build_after, name)
        tables = {name: f.result() for name, f in futures.items()}
    return row_counts(spark, {name: tables[name] for name in MART_TABLES})


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count of stored tables, as one job over their files."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["table_name"]: r["row_count"] for r in union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")).collect()}
    return spark.createDataFrame([(n, int(counts.get(n, 0))) for n in tables], "table_name string, row_count bigint")


PUBLISHED = "_published"


def _runs(spark: SparkSession, raw_dir: str, root: str) -> str:
    """Folder of the builds from the input files as they are now."""
    return table_path(root, files_fingerprint(spark, [table_path(raw_dir, n + ".parquet") for n in RAW_TABLES]))


def build_mart_from(spark: SparkSession, raw_dir: str, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """``build_mart`` over the raw tables of a folder, into a new run below ``root`` that
    readers see once all of its tables are written."""
    run = table_path(_runs(spark, raw_dir, root), new_run())
    counts = build_mart(spark, read_raw(spark, raw_dir), run, run_ts)
    mark_complete(spark, run, PUBLISHED)
    return counts


def published_mart(spark: SparkSession, raw_dir: str, root: str) -> dict[str, DataFrame] | None:
    """The newest published mart of the current input files, if there is one."""
    run = latest_run(spark, _runs(spark, raw_dir, root), PUBLISHED)
    return stored_tables(spark, run) if run else None


def stored_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The staged and mart tables written by ``build_mart``."""
    return {name: read_table(spark, target, name) for name in list(STAGED) + MART_TABLES}


def checks_on(tables_subset: set[str]) -> list[Check]:
    return [c for c in CHECKS if c.table in tables_subset]


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count per declared check: table_name, column_name, check_type, parent,
    failures, passed."""
    return check_counts(tables, CHECKS)


def newest_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The last published contents of every staged and mart table under ``root``."""
    runs = {name: latest_run(spark, table_path(root, name)) for name in [*STAGED, *MART_TABLES]}
    return {name: spark.read.parquet(run) for name, run in runs.items() if run}


def gated_build(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Build the mart layer by layer and write a mart table only when every check on every
    table upstream of it passes. Each table is published by itself, so a blocked one keeps its
    previous contents (``newest_tables``).

    Staged tables are checked before dimensions are built and dimensions before facts.
    Returns table_name, written, blocking_failures for the eight mart tables.
    """
    run_ts = run_ts or now_utc()
    tables: dict[str, DataFrame] = _publish_layer(stage_all(raw), root)
    failing: dict[str, set[Check]] = {}

    def run_checks(names: list[str]) -> None:
        subset = [c for c in CHECKS if c.table in names]
        if not subset:
            return
        for r in check_counts(tables, subset).collect():
            if r["failures"] > 0:
                failing.setdefault(r["table_name"], set()).add(
                    Check(r["table_name"], r["column_name"], r["check_type"],
                          *(r["parent"].split(".", 1) if r["parent"] else (None, None))))

    run_checks(list(STAGED))
    result = []
    for layer in (M.DIMENSIONS, M.FACTS):
        frames = {}
        for name in layer:
            blocking = set()
            for up in upstream_closure(name):
                blocking |= failing.get(up, set())
            if blocking:
                result.append((name, False, len(blocking)))
                continue
            frames[name] = build_table(spark, name, tables, run_ts)
            result.append((name, True, 0))
        tables.update(_publish_layer(frames, root))
        run_checks(list(frames))
    return spark.createDataFrame(result, "table_name string, written boolean, blocking_failures bigint")
