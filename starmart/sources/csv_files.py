"""Loading delivered CSV files (one header line, columns bound by position) into Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import FEEDS, struct_of
from starmart.sources.tables import table_path


def csv_load(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV by position against a declared schema, skipping one header line. A missing
    file, or a row that does not fit the schema, fails the read."""
    return (spark.read.schema(struct_of(ddl))
            .option("header", True).option("enforceSchema", True)
            .option("mode", "FAILFAST").option("escape", '"')
            .csv(path))


def raw_ingest(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Replace each raw table under ``target`` from ``<csv_dir>/<raw table>.csv`` and report
    the rows written per table (counted on the write itself, not by a second read)."""
    counts = []
    for _, (table, ddl) in FEEDS.items():
        observation = Observation(table)
        df = csv_load(spark, table_path(csv_dir, table + ".csv"), ddl)
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(table_path(target, table))
        counts.append((table, int(observation.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
