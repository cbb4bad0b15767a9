"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def owners_of(spark: SparkSession, values: int, each: int) -> int:
    """Into how many ranges to divide ``values`` so that one holds about ``each`` of them at most,
    however many there are; at least one for every shuffle partition."""
    return max(shuffle_partitions(spark), -(-values // each))


def keep_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``rows`` whose id is among ``ids``, with all their columns; a null id
    matches a null id."""
    return rows.alias("r").join(
        ids.select(F.col(id_col).alias("kept_id")).alias("k"), F.col(f"r.{id_col}").eqNullSafe(F.col("k.kept_id")), "left_semi"
    )


def by_owner(sent: DataFrame, owners: int) -> GroupedData:
    """``sent`` grouped by its column ``owner`` (an int from 0), each owner in a task of its own."""
    return sent.repartitionById(owners, F.col("owner")).groupBy("owner")
