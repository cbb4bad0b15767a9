"""Near-duplicate documents by an exact Jaccard join of their five-word shingles.

Two documents link when their shingle sets have a similarity of 0.8 or more; every document
gets the smallest id that links reach. No link between different sets is lost, and no group
of copies is expanded into pairs:

1. Documents with equal sets are one node, named by its smallest id.
2. A set can only have a partner if four fifths of its shingles occur in other sets. Each
   task sends its shingles, four bytes each, to the owners of hash ranges, who report how
   many of a set's shingles are shared. The few sets that are left go on.
3. With shingles ordered from rare to frequent, two partners share one among their first
   fifth. Sets connected by such shingles form a cluster, and links stay inside clusters.
4. A cluster's sets, their shingles in one order, form a prefix tree. Walking it once, the
   overlaps with all other sets are carried down and shared by everything below a node; a
   branch ends where no set that isn't connected yet can still reach the similarity. Large
   clusters are split into parts of sets of similar size. Two parts meet, in a task of bounded
   size, only if their sizes can reach the similarity.

Shingles are compared by 64-bit hashes. Defined results: a text without words (or null) has
an empty set and links with nothing; repeated rows share their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import by_owner, keep_ids, owners_of, stored
from starmart.llm.shingles import mix, shingle_sets
from starmart.operators.graph import connected_components

#: Shingles that the owner of a hash range holds, about.
HELD = 2_000_000
#: Shingles of a cluster that one task of the join holds, about.
PART = 500_000
#: Texts that a task turns into shingles at a time.
TEXTS = 2_500
#: Sets of one band of sizes differ by less than this factor. It exceeds 5/4, so that sets of
#: similarity 0.8 lie in the same or in neighbouring bands.
BAND = 1.3


def _names(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every set."""
    one = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
    two = np.array([mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return one.view(np.int64), two.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [*shingle_sets(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array([*map(len, sets)], pa.int64()), *map(pa.array, _names(sets))], ["doc_id", "n", "a", "b"])


def _send(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [*shingle_sets(batch.column(0))]
            names, sizes = _names(sets)[0], np.array([*map(len, sets)], np.int64)
            if not sizes.sum():
                continue
            prints = np.concatenate(sets)
            place = np.repeat(np.arange(len(sets)), sizes)
            owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(owner, kind="stable")  # by set within an owner
            cuts = np.searchsorted(owner[order], np.arange(owners + 1))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[k] : cuts[k + 1]]
                which, counts = np.unique(place[own], return_counts=True)
                rows.append((k, names[which].tobytes(), counts.astype(np.uint32).tobytes(), prints[own].astype(np.uint32).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["owner", "sets", "counts", "prints"])

    return send


def _column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()])


def _shared(sent: pa.Table, takers: int) -> pa.Table:
    """How many shingles of each set, in the owner's range, occur in another set as well; packed
    for the tasks that sum them up by set."""
    names, prints = np.repeat(_column(sent, "sets", np.int64), _column(sent, "counts", np.uint32)), _column(sent, "prints", np.uint32)
    order = np.lexsort((names, prints))
    names, prints = names[order], prints[order]
    first = np.ones(len(names), bool)  # copies of a set count once
    first[1:] = (names[1:] != names[:-1]) | (prints[1:] != prints[:-1])
    names, prints = names[first], prints[first]
    same = prints[1:] == prints[:-1]
    both = np.append(same, False) | np.append(False, same)
    found, counts = np.unique(names[both], return_counts=True)
    taker = found % takers
    to = np.unique(taker)
    pack = lambda values: pa.array([values[taker == t].tobytes() for t in to], pa.binary())
    return pa.table({"owner": pa.array(to, pa.int32()), "sets": pack(found), "counts": pack(counts.astype(np.int64))})


def _total(parts: pa.Table) -> pa.Table:
    """The shared shingles of each set over all ranges."""
    names, place = np.unique(_column(parts, "sets", np.int64), return_inverse=True)
    return pa.table({"a": names, "shared": np.bincount(place, _column(parts, "counts", np.int64), len(names)).astype(np.int64)})


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [*shingle_sets(batch.column(1))]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["node", "grams"])


def tree_links(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the place of the first set that links of similarity 0.8 or more reach."""
    k = len(sets)
    sizes = np.array([*map(len, sets)], np.int64)
    grams, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    shared = int((counts > 1).sum())  # grams of one set only can't overlap and stay out of the tree
    owner, ranks = np.repeat(np.arange(k), sizes), rank[place]
    holders = owner[np.lexsort((owner, ranks))]
    held = np.concatenate([[0], np.cumsum(np.sort(counts)[::-1])])
    paths = [np.sort(r[r < shared]) for r in np.split(ranks, np.cumsum(sizes)[:-1])]
    root = np.arange(k)
    overlap = np.zeros(k, np.int32)  # with the path from the root to the node reached

    def walk(grams: np.ndarray, step: int) -> None:
        for g in grams.tolist():
            overlap[holders[held[g] : held[g + 1]]] += step

    before, reached = np.empty(0, np.int64), 0
    for i in sorted(range(k), key=lambda i: paths[i].astype(">u4").tobytes()):
        path, n = paths[i], len(paths[i])
        common = min(len(before), n)
        differ = np.flatnonzero(before[:common] != path[:common])
        common = min(reached, int(differ[0]) if len(differ) else common)
        walk(before[common:reached], -1)  # leave the branch
        before, reached = path, common
        needed = -(-4 * (sizes[i] + sizes) // 9)
        needed[root == root[i]] = n + 1  # connected already
        while (overlap + (n - reached) >= needed).any():
            if reached == n:
                for j in np.flatnonzero(overlap >= needed).tolist():
                    root[(root == root[i]) | (root == root[j])] = min(root[i], root[j])
                break
            walk(path[reached : reached + 8], 1)
            reached = min(n, reached + 8)
    return root


def _join(key: tuple, part: pa.Table) -> pa.Table:
    nodes = part["node"].combine_chunks()
    lists = part["grams"].combine_chunks()
    root = tree_links([np.asarray(x.values).view(np.uint64) for x in lists])
    group = "-".join(str(k.as_py()) for k in key)
    return pa.table({"node": nodes, "link": pa.array([f"{group}-{r}" for r in root.tolist()])})


def _tiles(rows: DataFrame) -> DataFrame:
    """The sets of ``component, node, grams`` once for each task ``i, j`` that joins them. A small
    cluster is one task; a large one is cut into parts by size, then by hash."""
    size = F.size("grams")
    rows = rows.withColumn("band", F.floor(F.log(size) / F.log(F.lit(BAND))).cast("int"))
    bands = rows.groupBy("component", "band").agg(F.sum(size).alias("n"), F.count("*").alias("members"))
    clusters = bands.groupBy("component").agg(
        F.sum("n").alias("n"), F.sum("members").alias("members"),
        F.map_from_entries(F.collect_list(F.struct("band", F.floor(F.col("n") / PART).cast("int") + 1))).alias("parts"),
    ).where("members > 1")
    small = F.col("n") <= PART
    rows = rows.join(clusters, "component").withColumns({
        "band": F.when(small, 0).otherwise(F.col("band")), "parts": F.when(small, F.create_map(F.lit(0), F.lit(1))).otherwise(F.col("parts"))})
    name = lambda band, part: F.shiftleft(band.cast("long"), 32) + part
    near = F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1), lambda b: F.map_contains_key("parts", b))
    others = F.flatten(F.transform(near, lambda b: F.transform(F.sequence(F.lit(0), F.col("parts")[b] - 1), lambda p: name(b, p))))
    own = name(F.col("band"), F.pmod(F.xxhash64("node"), F.col("parts")[F.col("band")]))
    rows = rows.select("component", "node", "grams", own.alias("own"), F.explode(others).alias("other"))
    return rows.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "grams")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id``."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketch = stored(texts.mapInArrow(_sketch, f"doc_id {kind}, n long, a long, b long"))
    owners = owners_of(docs.sparkSession, sketch.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], HELD)
    sent = texts.select("text").mapInArrow(_send(owners), "owner int, sets binary, counts binary, prints binary")
    parts = by_owner(sent, owners).applyInArrow(lambda rows: _shared(rows, owners), "owner int, sets binary, counts binary")
    shared = by_owner(parts, owners).applyInArrow(_total, "a long, shared long")
    nodes = sketch.where("n > 0").groupBy("a", "b", "n").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes.join(shared, "a", "left").withColumn("open", F.coalesce(F.col("shared") * 5 >= F.col("n") * 4, F.lit(False))))

    sets = stored(keep_ids(texts, nodes.where("open").select(F.col("node").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
                  .mapInArrow(_read_sets, f"node {kind}, grams array<long>"))
    grams = sets.select("node", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    ordered = grams.join(frequent, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("own"))
    # the grams that a set has alone come first in its prefix
    prefix = F.size("own") - F.ceil(F.col("n") * 4 / 5).cast("int") + 1
    rare = ordered.where(prefix > 0).select("node", F.explode(F.slice("own", F.lit(1), prefix)).alias("g")).select("node", F.col("g.gram").alias("link"))
    rare = stored(rare)
    clusters = connected_components(rare.select("node"), rare)

    links = stored(_tiles(sets.join(clusters, "node")).groupBy("component", "i", "j").applyInArrow(_join, f"node {kind}, link string"))
    found = connected_components(links.select("node"), links)

    named = nodes.join(found, "node", "left").select("a", "b", "n", F.coalesce("component", "node").alias("component"))
    return sketch.join(named, ["a", "b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id."""
    first = near_duplicates(docs, id_col, text_col).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_ids(docs, first.select(F.col("doc_id").alias(id_col)), id_col)
