"""The corpus jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os
import string
import uuid
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    line_templates,
    merkle_manifest,
    ngram_join,
    piece_tokenizer,
    quality,
    ranked_search,
    source_mixing,
    token_counts,
    toxicity,
    training,
    url_filter,
    warc_archive,
    winnowing,
)
from starmart.llm.common import stored
from starmart.sources.tables import read_input, warehouse_root

#: Hosts and paths that the crawl keeps or leaves out.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


#: A document counts as toxic, or as good, from this score.
THRESHOLD = 0.3

#: Tokens that a model reads at once.
CONTEXT = 2048


def _scored(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int, operator: ModuleType,
            limit: int = training.MAX_EXAMPLES) -> DataFrame:
    """Train on the labelled documents outside one fold, then score all documents."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))
    held = training.fold(F.col("doc_id"), folds) == held_out
    model = operator.train(stored(training.examples(docs, labels, ~held, limit)))
    scores = operator.score_documents(docs, model)
    return scores.select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        *[c for c in scores.columns if c not in ("doc_id", "score")],
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, with the sentences that make it so."""
    return _scored(spark, data_dir, "toxic", 4, 2, toxicity)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality."""
    return _scored(spark, data_dir, "quality", 5, 0, quality, quality.MAX_EXAMPLES)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that its source contributes its share of words."""
    return source_mixing.mixing_plan(read_input(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_dedup.exact_groups(read_input(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages as WARC archives, then report every record from their capture index."""
    folder = warehouse_root(spark, "archives", uuid.uuid4().hex)
    pages = read_input(spark, data_dir, "pages")
    warc_archive.write_archives(pages, folder)
    page = lambda c: F.substring_index(c, ":", -1).try_cast(pages.schema["page_id"].dataType)
    return warc_archive.capture_index(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url_key", "captured_at",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, by its URL."""
    return url_filter.judge_urls(read_input(spark, data_dir, "pages"), URL_RULES)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    tokenizer = piece_tokenizer.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_digests(read_input(spark, data_dir, "documents"), tokenizer)


def piece_digests(docs: DataFrame, tokenizer: piece_tokenizer.PieceTokenizer, *more: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of the encoded documents, and ``more``
    of the columns ``ids, text``."""
    decoded = piece_tokenizer.decode_documents(piece_tokenizer.encode_documents(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), *more,
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 80% or more."""
    return ngram_join.near_duplicates(read_input(spark, data_dir, "documents"))


def drop_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_input(spark, data_dir, "documents"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness."""
    rows = winnowing.edited_likeness(read_input(spark, data_dir, "documents"))
    digest = lambda c: F.md5(F.concat_ws(",", F.col(c).cast("array<string>")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digest("prints").alias("fingerprint"),
        digest("edited_prints").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash tree of the documents by source, with a proof per document. Every fifth or so is
    then changed to lower case, to show that its hash no longer leads to the root."""
    docs = read_input(spark, data_dir, "documents")
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    leaf = merkle_manifest.row_digest(values)
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(training.fold(F.col("doc_id"), 5) == 0, merkle_manifest.row_digest(values | {"text": lower})).otherwise(leaf)
    rows = merkle_manifest.manifest(docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"), changed.alias("changed")))
    return rows.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", merkle_manifest.proof().alias("proof_sha256"),
        merkle_manifest.folded("changed").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and which are too long for a context of 2,048."""
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = token_counts.token_counts(read_input(spark, data_dir, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighted by rarity."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    items = read_input(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_search.search(docs, items).withColumnRenamed("query_id", "item_id")
