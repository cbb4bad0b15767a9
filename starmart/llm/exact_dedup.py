"""Exact deduplication of texts by an exchange of compressed fingerprints.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space. The corpus is not shuffled to find that out:

1. every block of documents sends its sorted distinct 64-bit fingerprints, Golomb-coded and
   cut into ranges, to the owners of those ranges;
2. an owner answers each block with a bitmap of the fingerprints that occur again elsewhere
   (a fingerprint that one block holds a million times is sent once, with a mark);
3. only documents so marked are suspects: their texts are grouped byte by byte, summed up
   before the shuffle, so a text with very many copies costs one row a task.

Defined results: a null text counts as empty; empty texts equal each other; rows repeated
under one id belong to the same group, and all of them stay if that id stays; a null id
never stays beside another; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import golomb
from starmart.llm.common import WHITE_SPACE, by_owner, keep_ids, owners_of, stored, text_or_empty

#: Fingerprints that one owner holds, about.
HELD = 5_000_000

_SENT = "owner int, block int, n int, width int, quotients binary, remainders binary, again binary"
_ANSWER = "block int, owner int, repeated binary"


def normalised(text_col: str) -> Column:
    return F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " ")


def _starts(owners: int) -> np.ndarray:
    """First fingerprint of each owner's range."""
    return np.array([(i << 64) // owners for i in range(owners)], np.uint64)


def _send(owners: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"block": [], "print": []}, dtype="int64"), *batches])
        starts = _starts(owners)
        for block, own in rows.groupby("block"):
            prints, counts = np.unique(own["print"].to_numpy().astype(np.int64).view(np.uint64), return_counts=True)
            cuts = [*np.searchsorted(prints, starts), len(prints)]
            for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    coded = golomb.encode(prints[a:b], int(starts[owner]))
                    yield pd.DataFrame([(owner, block, b - a, *coded, np.packbits(counts[a:b] > 1).tobytes())], columns=["owner", "block", "n", "width", "quotients", "remainders", "again"])

    return send


def _answer(owners: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        start = int(_starts(owners)[sent.owner.iloc[0]])
        lists = [golomb.decode(r.n, start, r.width, r.quotients, r.remainders) for r in sent.itertuples()]
        again = [np.unpackbits(np.frombuffer(r.again, np.uint8), count=r.n) for r in sent.itertuples()]
        _, place, blocks = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        marked = np.zeros(len(blocks), bool)
        marked[place[np.concatenate(again) > 0]] = True
        repeated = np.split((marked | (blocks > 1))[place], np.cumsum(sent.n)[:-1])
        return pd.DataFrame({"block": sent.block, "owner": sent.owner, "repeated": [np.packbits(x).tobytes() for x in repeated]})

    return answer


def _suspects(owners: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def suspects(own: pa.Table, answers: pa.Table) -> pa.Table:
        prints, place = np.unique(own["print"].to_numpy().view(np.uint64), return_inverse=True)
        cuts = [*np.searchsorted(prints, _starts(owners)), len(prints)]
        repeated = np.zeros(len(prints), bool)
        for owner, bitmap in zip(answers["owner"].to_pylist(), answers["repeated"].to_pylist()):
            a, b = cuts[owner], cuts[owner + 1]
            repeated[a:b] = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=b - a)
        return own.select(["doc_id"]).filter(pa.array(repeated[place]))

    return suspects


def repeated_prints(prints: DataFrame) -> DataFrame:
    """``doc_id`` of the rows of ``doc_id, print, block`` whose print occurs more than once."""
    owners = owners_of(prints.sparkSession, prints.count(), HELD)
    id_type = prints.schema["doc_id"].dataType.simpleString()
    sent = prints.select("block", "print").mapInPandas(_send(owners), _SENT)
    answers = by_owner(sent, owners).applyInPandas(_answer(owners), _ANSWER)
    return (
        prints.select("block", "doc_id", "print").groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(_suspects(owners), f"doc_id {id_type}")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A digest that two different texts share stops the job instead of merging them.
    """
    prints = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(normalised(text_col)).alias("print"),
        F.sha2(normalised(text_col), 256).alias("text_sha256"), F.spark_partition_id().alias("block"),
    ))
    ids = stored(repeated_prints(prints).distinct())
    texts = keep_ids(docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("text")), ids, "doc_id")
    groups = (
        texts.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy(F.sha2("text", 256).alias("text_sha256"))
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts"))
        .where(F.when(F.col("texts") == 1, True).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("boolean")))
    )
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text stays under a smaller id."""
    return keep_ids(docs, exact_groups(docs, id_col, text_col).where("kept").withColumnRenamed("doc_id", id_col), id_col)
