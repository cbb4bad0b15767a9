"""Token counts against the library on whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries, token_counts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PARTS = [" ", "  ", "\n", "\t", " ", " ", "̈", "\x1c", "\x85", "a", "Σ", "it's", "'S", "12", "é", "漢字", "...", "<|endoftext|>", "<|startoftext|>", "😀", "\x00"]


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    file = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return token_counts.TokenCounter(file), Tokenizer.from_file(file)


def whole(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=20).map("".join), st.text(max_size=30)), max_size=4))
def test_counts_equal_the_library(pair, texts):
    counter, tokenizer = pair
    assert counter.counts(texts) == [whole(tokenizer, t) for t in texts]


def test_long_texts_are_cut_without_a_difference(pair, monkeypatch):
    counter, tokenizer = pair
    monkeypatch.setattr(token_counts, "_PORTION", 50)
    texts = ["One two,  three\n four " * 40, "x" * 400 + " y", " " * 300 + "a", ""]
    assert counter.counts(texts) == [whole(tokenizer, t) for t in texts]


def test_counts_of_documents(spark, scratch_dir, documents):
    long = "word " * 2048
    rows = [(1, "One two"), (2, None), (3, ""), (4, long), (5, long + "end"), (5, "é"), (None, "x")]
    documents(*rows).write.parquet(scratch_dir + "/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    expect = [(i, len((t or "").encode()), whole(tokenizer, t or ""), whole(tokenizer, t or "") > 2048) for i, t in rows]
    got = [tuple(r) for r in queries.count_tokens(spark, scratch_dir).collect()]
    assert sorted(got, key=str) == sorted(expect, key=str)
    assert [r[3] for r in sorted(got, key=str)].count(True) == 1
    documents((1, "a")).limit(0).write.parquet(scratch_dir + "/none/documents.parquet")
    assert queries.count_tokens(spark, scratch_dir + "/none").count() == 0
