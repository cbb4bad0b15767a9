"""Exact copies, near duplicates and recurring lines, against brute force on small tables."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, golomb, line_templates, ngram_join
from starmart.llm.shingles import shingle_sets

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "bdfgklmnrs"]


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 70_000):
        values = np.unique(rng.integers(5, 1 << 63, n, np.uint64))
        assert (golomb.decode(len(values), 5, *golomb.encode(values, 5)) == values).all()


def test_exact_groups_match_brute_force(documents):
    rng = random.Random(2)
    texts = ["", None, " ", "a  b", "a b", "a\tb ", "a b\n", "x" * 50_000, "é", "a\u00a0b"]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(1000, "alone")]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expect = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_groups(documents(*rows)).collect()} == expect


def test_exact_dedup_keeps_columns_and_handles_no_rows(documents):
    docs = documents((2, "a"), (1, "a"), (3, None)).withColumn("keep_id", F.lit("own"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert exact_dedup.exact_groups(documents((1, "a")).limit(0)).count() == 0


def _component_by_brute_force(rows):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {(i, len(s), label[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  two"), (5, "a b c d e")]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, rows[10][1]), (501, rows[10][1].upper())]
    got = {tuple(r) for r in ngram_join.near_duplicates(documents(*rows)).collect()}
    assert got == _component_by_brute_force(rows)


def test_large_clusters_in_parts_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 150)
    rng = random.Random(11)
    base = [rng.choice(WORDS) for _ in range(160)]
    rows = []
    for i in range(60):  # one long text, in variants and excerpts of every length
        copy = base[: rng.choice([160, 150, 130, 110, 90, 60, 30])]
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        rows.append((i, " ".join(copy)))
    got = {tuple(r) for r in ngram_join.near_duplicates(documents(*rows)).collect()}
    assert got == _component_by_brute_force(rows)


def test_tree_of_a_long_text_and_many_excerpts():
    text = np.arange(1, 60_001, dtype=np.uint64)
    excerpts = [text[k : k + 20] for k in range(0, 60_000, 20)]
    near = [np.append(e[:-1], np.uint64(10**9 + k)) for k, e in enumerate(excerpts[:50])]
    tracemalloc.start()
    root = ngram_join.tree_links([text, *excerpts, *near])
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert root.tolist() == [*range(3001), *range(1, 51)]


def test_near_duplicates_without_rows(documents):
    assert ngram_join.near_duplicates(documents((1, "a")).limit(0)).count() == 0


def test_recurring_templates_stay_in_the_first_document(documents):
    footer = "page {} of the annual company report"
    rows = [(i, f"{' '.join(WORDS[20 * i : 20 * i + 20])}\n{footer.format(i)}\nshort line") for i in range(1, 6)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(*rows, (9, None), (10, ""))).collect()}
    assert got[1].text == rows[0][1]
    for i in range(2, 6):
        assert got[i].text == rows[i - 1][1].replace(footer.format(i) + "\n", "")
        assert (got[i].n_lines, got[i].n_dropped) == (3, 1)
    assert got[9].text == got[10].text == ""


def test_variable_words_belong_to_one_template(documents):
    names = ["anna", "bo", "cy", "dee"]
    rows = [(i, f"the order was sent to customer {n} by air mail today") for i, n in enumerate(names)]
    assert {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(documents(*rows)).collect()} == {0: 0, 1: 1, 2: 1, 3: 1}


def test_scattered_words_of_long_lines_are_variable(documents):
    line = [WORDS[i] for i in range(147)]
    rows = [(d, " ".join("x" * d if d and i % 12 == 5 else w for i, w in enumerate(line))) for d in range(4)]
    assert {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(documents(*rows)).collect()} == {0: 0, 1: 1, 2: 1, 3: 1}


def test_a_leaf_can_hold_several_templates(documents):
    frames = ["the order was sent to {} by air mail today", "the order was never paid so {} must call back", "the order was one that {} had not made himself"]
    rows = [(10 * k + i, f.format(n)) for k, f in enumerate(frames) for i, n in enumerate(["anna", "bo", "cy"])]
    rows.append((99, "the order was quite unlike all others in this table"))
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(documents(*rows)).collect()}
    assert got == {i: int(i % 10 > 0 and i != 99) for i, _ in rows}


def test_texts_of_a_large_batch_become_shingles_in_slices():
    n = ngram_join.TEXTS + 1
    batch = pa.record_batch([pa.array(range(n)), pa.array(["one two three"] * n)], ["doc_id", "text"])
    assert [b.num_rows for b in ngram_join._sketch(iter([batch]))] == [ngram_join.TEXTS, 1]


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([f"{i} some words of a text " * 40 for i in range(2000)])
    tracemalloc.start()
    assert sum(1 for _ in shingle_sets(texts)) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
