"""Ranked search of texts for many queries at once, over blocked posting lists.

1. Every text is split into terms once; kept are its length and the counts of terms in queries.
2. Some documents with a query's rarest terms are scored, which gives a score that the k-th best
   document reaches at least. A document without any of the query's essential terms can't reach
   it, so only their posting lists are needed.
3. Each posting list is clustered by the documents' similarity into blocks. A block stores the
   largest impact that any of its documents has in each term that goes with the list's own in a
   query.
4. A query takes the blocks of its essential lists and skips one only if its largest impacts
   don't add up to that score. All documents of the others are scored, each in one list.

Results are exact. Queries are taken in blocks of about ``QUERY_TERMS`` terms, and all that tasks
are sent depends on these terms alone.

Defined results: a null text has no terms; every row counts as a document, also under a repeated
or null id, null last among equal scores; rows under one query id are one query; a query
without terms, or an empty table, has no results.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.common import stored

#: Terms of the queries that are answered in one pass over the texts.
QUERY_TERMS = 100_000

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same on UTF-8 bytes: capital letters to small ones, all other ASCII but digits to spaces.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else 32 for b in range(256))
_SLICE = 1 << 20  # bytes of a text split at a time
_CELLS = 1 << 22  # impacts that a task lays out at a time
_SEEDS = 1000  # documents with rare terms that give a query its first score
_BLOCK = 64  # documents of a block, on average


@dataclass
class Query:
    """A query's terms as numbers, and which of them a document must hold to be among the best."""

    number: int
    terms: np.ndarray
    reach: int = 0  # a score that the k-th best document has at least
    essential: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _count_terms(vocabulary: dict[bytes, int]):
    """Length of each text, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                data = (text.as_py() or b"").translate(_BYTES)
                at, length, counts = 0, 0, Counter()
                while at < len(data):
                    end = data.find(b" ", at + _SLICE)
                    words = data[at:end if end >= 0 else len(data)].split()
                    length += len(words)
                    counts.update(map(vocabulary.get, words))
                    at = end if end >= 0 else len(data)
                counts.pop(None, None)
                lengths.append(length)
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array([x for c in found for x in part(c)], pa.int32())) for part in (Counter.keys, Counter.values)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return count


def _layouts(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids of some documents at a time, with their impacts as a table of terms x documents."""
    rows = max(1, _CELLS // max(1, n_terms))
    for whole in batches:
        for batch in (whole.slice(k, rows) for k in range(0, len(whole), rows)):
            terms, impacts = batch.column(1), batch.column(2)
            table = np.zeros((n_terms, len(batch)), np.int64)
            table[terms.flatten().to_numpy(), np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())] = impacts.flatten().to_numpy()
            yield batch.column(0), table


def _first_scores(queries: list[Query], leads: list[np.ndarray], weight: np.ndarray, k: int):
    """The ``k`` best scores that each query has among documents with its ``leads``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in _layouts(batches, len(weight)):
            numbers, scores = [], []
            for query, lead in zip(queries, leads):
                docs = np.flatnonzero(table[lead].any(0))
                best = np.sort(weight[query.terms] @ table[np.ix_(query.terms, docs)])[-k:]
                numbers.append(np.full(len(best), query.number, np.int32))
                scores.append(best)
            if scores:
                yield pa.record_batch([np.concatenate(numbers), np.concatenate(scores)], ["query", "score"])

    return score


@dataclass
class Lists:
    """The posting lists that queries need: for each essential term, the terms that go with it
    and the number of parts that its list is dealt to."""

    beside: dict[int, np.ndarray]
    parts: dict[int, int]
    first: dict[int, int]  # number of the list's first part
    n_groups: int

    @classmethod
    def of(cls, queries: list[Query], holders: np.ndarray) -> Lists:
        beside: dict[int, set[int]] = {}
        for query in queries:
            for term in query.essential.tolist():
                beside.setdefault(term, set()).update(query.terms.tolist())
        cells = {t: int(holders[t]) * len(own) for t, own in beside.items()}
        parts = {t: 1 + n // (_CELLS // 4) for t, n in cells.items()}
        first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
        return cls({t: np.array(sorted(own)) for t, own in beside.items()}, parts, first, 1 + sum(cells.values()) // _CELLS)


def _postings(lists: Lists, n_terms: int):
    """Parts of posting lists: each document with the impacts of the terms beside the list's own."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for ids, table in _layouts(batches, n_terms):
            rows = []
            for term, beside in lists.beside.items():
                docs = np.flatnonzero(table[term])
                if len(docs):
                    group = (lists.first[term] + turn % lists.parts[term]) % lists.n_groups
                    rows.append((group, term, ids.take(pa.array(docs)), table[np.ix_(beside, docs)].T.astype(np.int32).tobytes()))
            turn += 1
            if rows:
                groups, terms, docs, impacts = zip(*rows)
                ends = pa.array(np.cumsum([0, *map(len, docs)]), pa.int32())
                yield pa.record_batch([
                    pa.array(groups, pa.int32()), pa.array(terms, pa.int32()), pa.ListArray.from_arrays(ends, pa.concat_arrays(docs)), pa.array(impacts, pa.binary()),
                ], ["group", "term", "docs", "impacts"])

    return post


def _clusters(impacts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Number of the most similar of some evenly chosen documents, for each document."""
    points = (impacts * weight).astype(np.float32)
    centres = points[::_BLOCK]
    lengths = np.linalg.norm(centres, axis=1)
    return np.argmax(points @ (centres / np.maximum(lengths, 1)[:, None]).T, axis=1)


def _blocks(lists: Lists, weight: np.ndarray):
    """Cluster the parts of posting lists into blocks with their largest impacts."""

    def block(group: pa.Table) -> pa.Table:
        out = []
        numbers = group["term"].to_numpy()
        for term in np.unique(numbers).tolist():
            own = group.filter(pa.array(numbers == term))
            beside = lists.beside[term]
            ids = pa.concat_arrays([x.values for x in own["docs"]])
            impacts = np.frombuffer(b"".join(own["impacts"].to_pylist()), np.int32).reshape(-1, len(beside))
            cluster = _clusters(impacts, weight[beside])
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            largest = np.maximum.reduceat(impacts[order], starts)
            for start, end, most in zip(starts, [*starts[1:], len(order)], largest):
                docs = order[start:end]
                out.append((term, most.tobytes(), ids.take(pa.array(docs)), impacts[docs].tobytes()))
        terms, most, docs, impacts = zip(*out)
        ends = pa.array(np.cumsum([0, *map(len, docs)]), pa.int32())
        return pa.table({
            "term": pa.array(terms, pa.int32()), "largest": pa.array(most, pa.binary()),
            "docs": pa.ListArray.from_arrays(ends, pa.concat_arrays(docs)), "impacts": pa.array(impacts, pa.binary()),
        })

    return block


def _search(queries: list[Query], lists: Lists, weight: np.ndarray, k: int, id_type: pa.DataType):
    """The documents of each block that may be among the ``k`` best of a query."""
    asking: dict[int, list[tuple[Query, np.ndarray, np.ndarray]]] = {}
    for query in queries:
        for at, term in enumerate(query.essential.tolist()):
            # a document is scored in the list of the first essential term that it holds
            places = np.searchsorted(lists.beside[term], query.terms), np.searchsorted(lists.beside[term], query.essential[:at])
            asking.setdefault(term, []).append((query, *places))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, found, scores = [], [pa.array([], id_type)], []
            for term, largest, docs, impacts in zip(*(batch.column(c) for c in ("term", "largest", "docs", "impacts"))):
                most, table = np.frombuffer(largest.as_py(), np.int32), None
                for query, own, earlier in asking[term.as_py()]:
                    value = weight[query.terms]
                    if value @ most[own] < query.reach:
                        continue
                    if table is None:
                        table = np.frombuffer(impacts.as_buffer(), np.int32).reshape(-1, len(most))
                    score = np.where(table[:, earlier].any(1), 0, table[:, own] @ value)
                    # ids decide between equal scores later
                    least = max(query.reach, 1, np.partition(score, -k)[-k] if len(score) > k else 1)
                    best = np.flatnonzero(score >= least)
                    if len(best):
                        numbers.append(np.full(len(best), query.number, np.int32))
                        found.append(docs.values.take(pa.array(best)))
                        scores.append(score[best])
            if scores:
                yield pa.record_batch([np.concatenate(numbers), pa.concat_arrays(found), np.concatenate(scores)], ["query", "doc_id", "score"])

    return search


def _best(scores: DataFrame, k: int, *ties: Column) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), *ties)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(docs: DataFrame, asked: list[tuple[int, str]], k: int) -> DataFrame:
    """``query, doc_id, score, rank`` for the pairs of query and term."""
    vocabulary: dict[bytes, int] = {}
    terms: dict[int, list[int]] = {}
    for number, term in asked:
        terms.setdefault(number, []).append(vocabulary.setdefault(term.encode(), len(vocabulary)))
    queries = [Query(number, np.array(sorted(own))) for number, own in terms.items()]
    id_name, id_type = docs.schema["doc_id"].dataType.simpleString(), to_arrow_type(docs.schema["doc_id"].dataType)
    counted = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _count_terms(vocabulary), f"doc_id {id_name}, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    padded = 10 + F.call_function("div", F.lit(90 * n_docs) * F.col("n"), F.lit(max(n_terms, 1)))
    impact = lambda tf: F.call_function("div", 1_000_000_000 * tf.cast("long"), 1000 * tf.cast("long") + 8 * padded)
    vectors = counted.where(F.size("terms") > 0).select("doc_id", "terms", F.transform("counts", impact).alias("impacts"))

    holders, largest = np.zeros((2, len(vocabulary)), np.int64)
    pairs = vectors.select(F.explode(F.arrays_zip("terms", "impacts")).alias("t")).groupBy("t.terms").agg(F.count("*"), F.max("t.impacts"))
    for term, n, most in pairs.collect():  # a row per term of the queries
        holders[term], largest[term] = n, most
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    leads = [_rarest(query.terms, holders) for query in queries]
    first = vectors.mapInArrow(_first_scores(queries, leads, weight, k), "query int, score long")
    reach = dict(_best(first, k).where(F.col("rank") == k).select("query", "score").collect())
    for query in queries:
        query.reach = reach.get(query.number, 0)
        query.essential = _essential(query, weight * largest, holders)
    lists = Lists.of(queries, holders)
    posted = vectors.mapInArrow(_postings(lists, len(vocabulary)), f"group int, term int, docs array<{id_name}>, impacts binary")
    blocks = posted.groupBy("group").applyInArrow(_blocks(lists, weight), f"term int, largest binary, docs array<{id_name}>, impacts binary")
    found = blocks.mapInArrow(_search(queries, lists, weight, k, id_type), f"query int, doc_id {id_name}, score long")
    return _best(found, k, F.col("doc_id").asc_nulls_last())


def _rarest(terms: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """The rarest terms, which together about ``_SEEDS`` documents or more hold."""
    terms = terms[holders[terms] > 0]
    terms = terms[np.argsort(holders[terms], kind="stable")]
    return terms[:np.searchsorted(np.cumsum(holders[terms]), _SEEDS) + 1]


def _essential(query: Query, most: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """The query's terms, rarest first, but for those that can't add up to its reach alone; a
    term adds at most ``most`` to a score."""
    terms = query.terms[np.argsort(most[query.terms], kind="stable")]
    terms = terms[np.searchsorted(np.cumsum(most[terms]), max(query.reach, 1)):]
    return terms[np.argsort(holders[terms], kind="stable")]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the ``k`` best of ``docs`` (``doc_id, text``) for each of
    ``queries`` (``query_id, text``)."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = stored(queries.select("query_id", F.explode(F.regexp_extract_all(small, F.lit(_TERM), F.lit(0))).alias("term")).distinct())
    passes = 1 + terms.count() // QUERY_TERMS
    answers = None
    for i in range(passes):
        own = terms.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i)
        numbers: dict[object, int] = {}
        asked = [(numbers.setdefault(r.query_id, len(numbers)), r.term) for r in own.collect()]
        names = docs.sparkSession.createDataFrame(
            [(n, name) for name, n in numbers.items()], f"query int, query_id {queries.schema['query_id'].dataType.simpleString()}")
        part = _answer(docs, asked, k).join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")
        answers = part if answers is None else answers.unionByName(part)
    return answers
