"""Hash trees of a dataset, against plain recursion."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle_manifest, queries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    texts = [None if v is None else str(v) for v in row]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def tree(hashes):
    """Root of the hashes and, for each, the ones beside it at every level."""
    beside, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, p in enumerate(places):
            run = p // 16 * 16
            beside[i].append((hashes[run:p], hashes[p + 1:run + 16]))
            places[i] = p // 16
        hashes = [sha(*hashes[k:k + 16]) for k in range(0, len(hashes), 16)]
    return hashes[0], beside


def fold(node, path):
    for before, after in path:
        node = sha(*before, node, *after)
    return node


def expected(rows):
    """rows of doc_id, text, lang, source, n_chars, as the table has them"""
    groups = {}
    for i, text, lang, source, n in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(source, []).append((i, source, lang, n, text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row_hash(r) for r in groups[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    result = set()
    for s, top in zip(names, tops):
        for row, own in zip(groups[s], trees[s][1]):
            path = own + top
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            end = fold(row_hash((*row[:4], text)), path)
            result.add((row[0], row_hash(row), trees[s][0], root, sha(*[h for a, b in path for h in a + b]), end, end == root))
    return result


def stored_rows(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        folder + "/documents.parquet")
    return folder


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_manifest_matches_plain_recursion(spark, scratch_dir, sources):
    ids = [*range(-40, 330), *range(32_700, 32_800), 1 << 20, 1 << 45, (1 << 63) - 1, -(1 << 63)]
    names = [None, "", "é", "z", "a b", *(f"s{k}" for k in range(20))][:sources]
    rows = [(i, [None, "", "Été A", "plain", "x" * 5000][k % 5], None if k % 7 else "en", names[min(k % 31, sources - 1)], k)
            for k, i in enumerate(ids)]
    got = queries.dataset_manifest(spark, stored_rows(spark, scratch_dir, rows))
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_one_row_and_no_rows(spark, scratch_dir):
    one = queries.dataset_manifest(spark, stored_rows(spark, scratch_dir + "/one", [(3, "a", None, None, 1)])).collect()
    leaf = row_hash((3, None, None, 1, "a"))
    assert [tuple(r) for r in one] == [(3, leaf, leaf, leaf, sha(""), leaf, True)]
    assert queries.dataset_manifest(spark, stored_rows(spark, scratch_dir + "/none", [])).count() == 0


def test_missing_and_repeated_ids_keep_their_rows(spark):
    rows = [("g", i, sha(str(k)), k) for k, i in enumerate([None, 5, None, 5, 5, 4, 6])] + [("g", 5, sha("1"), 9)]
    got = merkle_manifest.manifest(spark.createDataFrame(rows, "group string, id long, leaf string, size int"))
    assert sorted(r.size for r in got.collect()) == [0, 1, 2, 3, 4, 5, 6, 9]
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    assert {r.root for r in got.collect()} == {sha(*[r[2] for r in order])}
    assert all(r.ok for r in got.select((merkle_manifest.folded("leaf") == F.col("root")).alias("ok")).collect())
