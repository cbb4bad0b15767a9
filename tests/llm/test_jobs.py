"""The corpus jobs and the pipeline over small tables: folds, thresholds, ids, and empty input."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from starmart.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CALM = ["red", "green", "stone", "river", "cloud", "table", "glass", "light", "paper", "field"]


def _write(spark, folder, docs, labels, pages=()):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents; every fourth is rude, and shouts."""
    rng = random.Random(13)
    docs, labels = [], []
    for i in range(400):
        rude = i % 4 == 0
        words = [rng.choice(CALM) + rng.choice(CALM) for _ in range(30)]
        text = " ".join(words[:15]) + (". YOU NITWIT!! " if rude else ". ") + " ".join(words[15:]) + "."
        docs.append((i, text, "en", "ab"[i % 2], len(text)))
        labels.append((i, int(not rude), int(rude)))
    return docs, labels


def test_scores_of_held_out_documents(spark, scratch_dir, corpus):
    docs, labels = corpus
    # wrong labels in the held-out folds, which a model must not learn from
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    labels = [(i, 1 - q if fold(i, 5) == 0 else q, 1 - t if fold(i, 4) == 2 else t) for i, q, t in labels]
    folder = _write(spark, scratch_dir, [*docs, (1000, None, None, None, None), (1001, "", None, None, 0)], labels)
    for job, parts, held, wanted in [(queries.score_toxicity, 4, 2, lambda i: i % 4 == 0), (queries.score_quality, 5, 0, lambda i: i % 4 != 0)]:
        rows = {r.doc_id: r for r in job(spark, folder).collect()}
        assert len(rows) == 402
        for i, r in rows.items():
            assert r.held_out == (fold(i, parts) == held) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert sum(rows[i].predicted == wanted(i) for i in range(400)) >= 390


def test_pipeline_keeps_one_clean_document_of_each_group(spark, scratch_dir, corpus):
    docs, labels = corpus
    copies = [(1000 + i, docs[i][1].replace(" ", "  "), "en", "a", None) for i in (1, 2, 3)]
    near = [(2000 + i, docs[i][1] + " stone", "en", "b", None) for i in (5, 6, 7)]
    rows = corpus_pipeline.run(spark, _write(spark, scratch_dir, docs + copies + near, labels)).collect()
    assert {r.doc_id for r in rows} <= {i for i in range(400) if i % 4}
    for source in (0, 1):  # weights 1 and 2: the first source gives up documents, the second repeats them
        taken = [r for r in rows if r.doc_id % 2 == source]
        words = sum(len(re.findall(r"\S+", docs[r.doc_id][1])) for r in taken)
        assert abs(words - 300 * 30 * (source + 1) / 3) <= 60
    assert all(r.decoded_sha256 == hashlib.sha256(docs[r.doc_id][1].encode()).hexdigest() and r.n_tokens == len(r.ids) for r in rows)


def test_jobs_accept_empty_tables(spark, scratch_dir):
    folder = _write(spark, scratch_dir, [], [])
    jobs = [
        queries.score_toxicity, queries.score_quality, queries.drop_templates, queries.mix_sources, queries.exact_copies, queries.encode_pieces,
        queries.archive_pages, queries.filter_urls, queries.near_copies, queries.fingerprint_edits, queries.dataset_manifest, queries.count_tokens,
        corpus_pipeline.run,
    ]
    assert {job.__name__: job(spark, folder).count() for job in jobs} == {job.__name__: 0 for job in jobs}


def test_pages_and_copies_by_id(spark, scratch_dir):
    pages = [(1, "http://a.com/", "same"), (2, "http://b.com/", "same"), (3, None, None)]
    docs = [(5, "a b", None, "s", 3), (4, "a  b", None, None, 4), (9, None, None, "s", None)]
    folder = _write(spark, scratch_dir, docs, [], pages)
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in queries.archive_pages(spark, folder).collect()) == [
        (1, "revisit", 2, 4), (2, "response", None, 4), (3, "response", None, 0)]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in queries.exact_copies(spark, folder).collect()) == [
        (4, 4, 2, True), (5, 4, 2, False), (9, 9, 1, True)]
