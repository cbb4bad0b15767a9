"""The training corpus, from raw documents to token ids.

Toxic documents go first, then exact copies, then near duplicates; the rest is mixed so that
each source contributes its share of words, and encoded. Every stage takes the documents that
the one before it kept and is stored before the next one starts, so a lost executor costs
part of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, ngram_join, source_mixing, toxicity, training
from starmart.llm.common import keep_ids, stored
from starmart.llm.piece_tokenizer import PieceTokenizer
from starmart.llm.queries import THRESHOLD, piece_digests
from starmart.sources.tables import read_input, warehouse_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model, trained on all labelled ones, doesn't reject."""
    labels = read_input(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(stored(training.examples(docs, labels, F.lit(True))))
    return keep_ids(docs, toxicity.score_documents(docs, model).where(F.col("score") < THRESHOLD), "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target share asks for."""
    return source_mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of what they decode to."""
    return piece_digests(docs, PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each stored as Parquet."""
    docs, folder = read_input(spark, sf_dir, "documents"), warehouse_root(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
