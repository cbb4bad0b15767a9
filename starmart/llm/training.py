"""Labelled examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bound on the labelled documents that a classifier is fitted on.
MAX_EXAMPLES = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def examples(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, text, label`` of at most about ``limit`` documents, drawn by a hash of their
    ids from the rows of ``labels`` (``doc_id, label``) that are ``usable`` and not null. The
    labels drawn are few enough to send to every task, so no text is shuffled."""
    known = labels.where(usable & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn.select("doc_id", "label")), "doc_id")
