"""Delivered CSV files of the four feeds, kept as typed raw tables under one folder.

Input is the delivered text as rows (file_name, line_no, line). The manifest names, for each file,
the load that holds its current rows. A load parses only files that are new or have changed, into
folders of its own, and then writes the next manifest as a whole. So a file delivered again
replaces what it brought before, a load that stops leaves nothing behind that a reader could
see, and the order of deliveries doesn't matter.

A file with a malformed line counts as failed and adds nothing to ``raw_rows``. ``line_report`` and
``quarantined_lines`` look at single lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir
from starmart.sources.csv_lines import FIELD_COUNT, parse_lines
from starmart.sources.schemas import FEEDS, struct_of
from starmart.sources.tables import latest_run, new_run, publish_table, table_path

FEED_OF_FILE = r"^(.*)_p\d+_\d+\.csv$"
MANIFEST, QUARANTINE = "files", "quarantine"
_LINE = "file_name string, line_no bigint, ok boolean, reason string, load string"
_BAD_LINE = "file_name string, line_no bigint, feed string, line string, reason string, load string"


def with_feed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("feed", F.regexp_extract("file_name", FEED_OF_FILE, 1))


def manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of each file delivered so far: ``file_name, digest, feed, status, rows,
    load``; None before the first load."""
    newest = latest_run(spark, table_path(root, MANIFEST))
    return spark.read.parquet(newest) if newest else None


def load_files(feed_lines: DataFrame, root: str) -> DataFrame:
    """Load the delivered files that are new or have changed. Returns ``file_name, feed, status,
    rows`` for every delivered file."""
    spark = feed_lines.sparkSession
    ensure_checkpoint_dir(spark)
    line = F.struct("line_no", "line")
    delivered = with_feed(feed_lines.groupBy("file_name").agg(F.concat_ws(
        "-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(line))), F.hex(F.bit_xor(F.xxhash64(F.lit(1), line)))
    ).alias("digest"))).checkpoint()
    known = manifest(spark, root)
    changed = delivered if known is None else delivered.join(known, ["file_name", "digest"], "left_anti")
    if not changed.isEmpty():
        load = new_run()
        counts = _store_lines(feed_lines.join(changed.select("file_name"), "file_name", "left_semi"), root, load)
        loaded = (F.coalesce("bad", F.lit(0)) == 0) & F.col("feed").isin(*FEEDS)
        files = changed.join(counts, "file_name", "left").select(
            "file_name", "digest", "feed", F.when(loaded, "loaded").otherwise("failed").alias("status"),
            F.when(loaded, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rows"), F.lit(load).alias("load"))
        if known is not None:
            files = files.unionByName(known.join(changed.select("file_name"), "file_name", "left_anti"))
        known = publish_table(files, root, MANIFEST)
    return known.join(delivered.select("file_name"), "file_name", "left_semi").select("file_name", "feed", "status", "rows")


def _store_lines(lines: DataFrame, root: str, load: str) -> DataFrame:
    """Parse the data lines and store them as rows of ``load``, bad ones also with their text.
    Returns ``file_name, n, bad``: the number of a file's lines, and of those that are bad."""
    spark = lines.sparkSession
    # the header is line 1
    data = with_feed(lines.where((F.col("line_no") != 1) & (F.col("line") != "")))
    bad = data.where(~F.col("feed").isin(*FEEDS)).select("file_name", "line_no", "feed", "line", F.lit(FIELD_COUNT).alias("reason"))
    stored = []
    for feed, (table, ddl) in FEEDS.items():
        path = table_path(table_path(root, table), f"load={load}")
        parsed = parse_lines(data.where(F.col("feed") == feed), struct_of(ddl))
        parsed.withColumn("line", F.when(~F.col("ok"), F.col("line"))).drop("feed").write.parquet(path)
        stored.append(spark.read.parquet(path).select("file_name", "line_no", F.lit(feed).alias("feed"), "line", "reason", "ok"))
    for rows in stored:
        bad = bad.unionByName(rows.where(~F.col("ok")).drop("ok"))
    bad.write.parquet(table_path(table_path(root, QUARANTINE), f"load={load}"))
    found = stored[0]
    for rows in stored[1:]:
        found = found.unionByName(rows)
    return found.groupBy("file_name").agg(F.count("*").alias("n"), F.count_if(~F.col("ok")).alias("bad"))


def _current(spark: SparkSession, root: str, table: str, ddl: str, status: tuple[str, ...] = ("loaded", "failed")) -> DataFrame:
    """The stored lines of each file's current load."""
    files = manifest(spark, root).where(F.col("status").isin(*status)).select("file_name", "load")
    return spark.read.schema(struct_of(ddl)).parquet(table_path(root, table)).join(files, ["file_name", "load"], "left_semi")


def raw_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw tables: the rows of all files that loaded, as last delivered."""
    return {
        table: _current(spark, root, table, f"{ddl}, {_LINE}", ("loaded",)).select(*struct_of(ddl).names)
        for table, ddl in FEEDS.values()
    }


def good_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed's typed rows, those of failed files included."""
    table, ddl = FEEDS[feed]
    return _current(spark, root, table, f"{ddl}, {_LINE}").where("ok").select(*struct_of(ddl).names)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines as last delivered: ``file_name, line_no, feed, line, reason``."""
    return _current(spark, root, QUARANTINE, _BAD_LINE).drop("load")


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, feed, ok, reason`` for every data line as last delivered."""
    report = quarantined_lines(spark, root).select("file_name", "line_no", "feed", F.lit(False).alias("ok"), "reason")
    for feed, (table, _) in FEEDS.items():
        good = _current(spark, root, table, _LINE).where("ok")
        report = report.unionByName(good.select("file_name", "line_no", F.lit(feed).alias("feed"), "ok", "reason"))
    return report
