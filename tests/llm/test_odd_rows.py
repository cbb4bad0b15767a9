"""Every corpus operator over null and repeated ids, null columns and clashing column names."""

import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    line_templates,
    ngram_join,
    quality,
    queries,
    source_mixing,
    toxicity,
    training,
    warc_archive,
    winnowing,
)
from starmart.llm.piece_tokenizer import PieceTokenizer

LINE = "one two three four five six seven"
ROWS = [(None, LINE), (None, None), (None, "x y"), (1, LINE), (1, LINE), (2, None), (3, ""), (4, LINE + "\n" + LINE), (5, LINE + " eight")]
CLASHING = ["keep_id", "kept_id", "n", "a", "b", "node", "component", "block", "guest", "size", "label", "line", "score", "ids"]


@pytest.fixture()
def odd(documents):
    return documents(*ROWS, (6, "z", None)).withColumns({c: F.lit("own") for c in CLASHING})


def test_rows_stay_whole(spark, odd, piece_model):
    n = len(ROWS) + 1
    labels = spark.createDataFrame([(None, 1), (1, 1), (2, 0), (3, None), (5, 0)], "doc_id long, label int")
    examples = training.examples(odd, labels, F.lit(True))
    results = {
        "toxicity": toxicity.score_documents(odd, toxicity.train(examples)),
        "quality": quality.score_documents(odd, quality.train(examples)),
        "lines": line_templates.drop_recurring_lines(odd),
        "mixing": source_mixing.mixing_plan(odd),
        "copies": exact_dedup.exact_groups(odd),
        "near copies": ngram_join.near_duplicates(odd),
        "fingerprints": winnowing.edited_likeness(odd),
        "pieces": queries.piece_digests(odd, PieceTokenizer(piece_model)),
    }
    expected = sorted(str(r[0]) for r in [*ROWS, (6,)])
    for name, result in results.items():
        assert sorted(str(r.doc_id) for r in result.select("doc_id").collect()) == expected, name
    assert len(expected) == n


def test_filters_keep_the_columns(odd):
    for kept in (exact_dedup.drop_copies(odd), ngram_join.drop_near_duplicates(odd), source_mixing.mix(odd)):
        assert kept.columns == odd.columns
        assert {r.label for r in kept.collect()} == {"own"}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_without_an_id(spark, scratch_dir, compression):
    rows = [(None, "http://a.com/", "x", "own"), (7, None, "x", "own"), (None, None, None, "own"), (8, "http://b.com/", "y", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc_archive.write_archives(pages, scratch_dir + "/warc", compression=compression)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc_archive.capture_index(spark, scratch_dir + "/warc").collect())
    assert got == [
        ("urn:page:", "response", None, 0), ("urn:page:", "revisit", "urn:page:7", 1),
        ("urn:page:7", "response", None, 1), ("urn:page:8", "response", None, 1),
    ]
