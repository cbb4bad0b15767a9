"""Tokenizer, classifiers, fingerprints and mixing on small tables."""

import random
import re

import numpy as np
import sentencepiece
import xxhash

from starmart.llm import quality, source_mixing, toxicity, winnowing
from starmart.llm.piece_tokenizer import PieceTokenizer, decode_documents, encode_documents

ODD = ["", " ", "  a  b ", "\n x\n", "a\r\n;\r b", "<s> </s>", "▁x ▁▁ y", "é 漢 \U0001f600", "\0a", "ab" * 3000, "x" + " " * 50 + "y"]


def test_pieces_equal_the_library(spark, documents, piece_model):
    rng = random.Random(4)
    letters = "abcdefghinorstABCD019 \n.,;(){}éü漢"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.choice([5, 50, 2000]))) for _ in range(100)]
    library, tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model), PieceTokenizer(piece_model)
    docs = documents(*enumerate(texts), (9999, None))
    for r in decode_documents(encode_documents(docs, tokenizer), tokenizer).collect():
        ids = library.encode(texts[r.doc_id] if r.doc_id < 9999 else "")
        assert r.ids == ids
        assert r.text == library.decode(ids)


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def test_toxic_sentences_are_located(spark, documents):
    # sentences made up for this test
    rng = random.Random(5)
    sentence = lambda: " ".join(rng.choice(["red", "green", "stone", "river", "cloud", "table"]) for _ in range(6)) + "."
    rows = [(" ".join([sentence() for _ in range(5)] + ["you are a nitwit!" if i % 3 == 0 else "you are a friend!"] + [sentence()]), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train(_labelled(spark, rows))
    text = "A river. What a nitwit! A stone."
    got = {r.doc_id: r for r in toxicity.score_documents(documents((1, text), (2, "A river. " * 500), (3, None), (4, "")), model).collect()}
    assert got[1].score > 0.9 and [text[s.start : s.end].strip() for s in got[1].offending] == ["What a nitwit!"]
    assert max(got[i].score for i in (2, 3, 4)) < 0.3 and not got[2].offending
    assert toxicity.train(_labelled(spark, [("a", 0)])).document("anything at all")[0] < 0.01


def test_quality_on_unseen_texts(spark, documents):
    rng = random.Random(6)
    words = lambda: [rng.choice(["red", "green", "stone", "river", "cloud", "table"]) for _ in range(20)]
    good = lambda: " ".join(words()).capitalize() + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in words())
    model = quality.train(_labelled(spark, [(good(), 1) for _ in range(150)] + [(bad(), 0) for _ in range(50)]))
    rows = [(i, good() if i % 2 else bad()) for i in range(40)]
    got = {r.doc_id: r.score for r in quality.score_documents(documents(*rows, (100, None), (101, "")), model).collect()}
    assert all((got[i] >= 0.3) == (i % 2 == 1) for i in range(40))
    assert got[100] == got[101] and 0 <= got[100] <= 1
    assert quality.train(_labelled(spark, [("a", 1)])).score("b") > 0.9


def _winnowed(text):
    """Plain version of the fingerprints: (position, hash) of the rightmost least k-gram of every window."""
    flat = re.sub(r"[\x20\x09-\x0d]+", " ", text).strip(" ")
    grams = []
    for i, c in enumerate(flat):
        if c != " ":
            first = re.match(r"[^ ]{1,4}", flat[i:]).group()
            rest = flat[i + len(first) :]
            space = " " if rest[:1] == " " else ""
            grams.append(first + space + re.match(r"[^ ]{0,4}", rest[len(space) :]).group())
    values = [xxhash.xxh64_intdigest(g.encode(), 42) >> winnowing.PLACES + 1 for g in grams]
    chosen = set()
    for i in range(len(values)):
        window = values[i : i + 4]
        chosen.add(max(i + j for j, v in enumerate(window) if v == min(window)))
    return sorted((p, values[p]) for p in chosen)


def test_fingerprints_match_a_plain_version(documents):
    rng = random.Random(12)
    texts = ["", "a", "aaaaaaaaaaaaaaaa", "ab ab ab ab ab ab ab", " é\t漢字漢字漢字漢字 x\n", "x" * 3000]
    texts += ["".join(rng.choice("aab  \n") for _ in range(200)) for _ in range(20)]
    for r in winnowing.fingerprints(documents(*enumerate(texts))).collect():
        assert sorted(zip(r.positions, r.hashes)) == _winnowed(texts[r.doc_id])


def test_fingerprints_of_edits(documents):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(30, 90))) for _ in range(30)]
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, "")]
    got = {r.doc_id: r for r in winnowing.edited_likeness(documents(*rows)).collect()}
    flat = [(i, t or "") for i, t in rows]
    for (i, t), (_, following) in zip(flat, flat[1:] + flat[:1]):
        quarter = len(t) // 4
        assert (got[i].n_chars, got[i].edited) == (len(t), t[: len(t) - quarter] + following[:quarter])
    assert min(got[3 * i].near_edited for i in range(30)) > 0.4 and max(got[3 * i].near_next for i in range(29)) < 0.1


def test_windows_always_leave_a_fingerprint(documents):
    rng = random.Random(8)
    text = " ".join(rng.choice(["ab", "abcd", "abcdefg", "x"]) for _ in range(200))
    same = {r.doc_id: r for r in winnowing.fingerprints(documents((1, text), (2, text), (3, "a"), (4, None))).collect()}
    assert same[1].hashes == same[2].hashes and len(same[3].hashes) == 1 and same[4].hashes == []
    places = sorted(same[1].positions)
    assert places[0] < 4 and max(np.diff(places)) <= 4 and places[-1] >= len(text.replace(" ", "")) - 4


def test_fingerprints_survive_a_shift_without_spaces(documents):
    rng = random.Random(10)
    text = "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(2000))  # made-up text
    got = {r.doc_id: set(r.hashes) for r in winnowing.fingerprints(documents((1, text), (2, "\u4e00" + text), (3, text[700:711]))).collect()}
    assert len(got[1] & got[2]) >= 0.99 * len(got[1]) and got[1] & got[3]


def test_targets_are_capped_and_reshared():
    assert source_mixing.share_out([100, 100, 100], [1, 2, 3], 3) == [50.0, 100.0, 150.0]
    assert source_mixing.share_out([300, 290, 10, 0], [1, 2, 3, 1], 3) == [190.0, 380.0, 30.0, 0.0]


def test_mixing_reaches_the_targets(documents):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "b", "c", None])) for i in range(1200)] + [(5000, None, "a")]
    docs = documents(*rows)
    plan = source_mixing.mixing_plan(docs).collect()
    taken = {}
    for r in plan:
        source = (r.target, r.source_size)
        taken[source] = taken.get(source, 0) + r.taken
        assert r.taken <= 3 * r.size
    assert len(taken) == 4 and all(abs(t - n) < 0.02 * t for (t, _), n in taken.items())
    assert sorted(map(tuple, source_mixing.mixing_plan(docs).collect())) == sorted(map(tuple, plan))
    mixed = source_mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_chance_of_a_document_equals_the_fraction(spark):
    # every source is as good as one document, or ten of equal size, with a rate of 1.67 or so
    sizes = [(f"{k}", f"{k}-{i}", 600 // n) for k in range(400) for n in [1 if k % 2 else 10] for i in range(n)]
    rows = spark.createDataFrame(sizes, "source string, doc_id string, size long")
    rates = spark.createDataFrame([(f"{k}", 600, 1000.0, 1, 0.67) for k in range(400)], "source string, source_size long, target double, whole int, fraction double")
    drawn = source_mixing.long_draws(rows, rates).collect()
    alone = [r.more for r in drawn if int(r.source) % 2]
    assert len(alone) == 200 and 0.57 < sum(alone) / 200 < 0.77
    tens = {}
    for r in drawn:
        if int(r.source) % 2 == 0:
            tens[r.source] = tens.get(r.source, 0) + r.more
    assert set(tens.values()) == {6, 7} and 0.64 < sum(tens.values()) / 2000 < 0.7
