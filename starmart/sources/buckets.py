"""Tables stored in buckets, so that joins and sums on their keys need no shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.tables import CODEC, latest_run, new_run, table_path


def _folder(root: str, name: str, keys: Sequence[str], buckets: int) -> str:
    return table_path(root, f"{name}-by-{'-'.join(keys)}-in-{buckets}")


def store_bucketed(df: DataFrame, root: str, name: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` as the newest run of table ``name``, one sorted file per bucket, and read it back."""
    path = table_path(_folder(root, name, keys, buckets), new_run())
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("compression", CODEC).option("path", path).saveAsTable(_table(path)))
    return df.sparkSession.table(_table(path))


def read_bucketed(spark: SparkSession, root: str, name: str, keys: Sequence[str], buckets: int) -> DataFrame | None:
    """The newest run of a table that any session has stored, or None. Parquet files don't tell how
    they are bucketed, so the table is declared to this session's catalog."""
    path = latest_run(spark, _folder(root, name, keys, buckets))
    if not path:
        return None
    if not spark.catalog.tableExists(_table(path)):
        by = ", ".join(f"`{k}`" for k in keys)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {_table(path)} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(_table(path))


def _table(path: str) -> str:
    """A table name for a run; the folder's own names and the run's make it unique."""
    return "bucketed_" + hashlib.md5("/".join(path.rsplit("/", 3)[1:]).encode()).hexdigest()
