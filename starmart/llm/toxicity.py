"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's chance to offend is a logistic function of the character pieces of its words; a
document's is the noisy-or of its sentences, so one sentence suffices and harmless ones don't
dilute it. The sentence model is trained through the noisy-or from document labels alone,
and then locates the offending sentences.

Training takes three steps: Spark counts in how many toxic and other examples each piece
occurs; the pieces that clearly favour toxic documents become features; the driver fits their
weights on the features of a bounded number of examples. Scoring covers whole texts.

Defined results: null and empty texts have no sentence and score 0; with no toxic example,
nothing is toxic; repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 5
SENTENCE = re.compile(r"[^.!?\n]*[^\s.!?][^.!?\n]*[.!?]*")
_CACHED_WORDS = 300_000


def word_pieces(word: str) -> set[str]:
    """Runs of five characters of a word, its ends marked."""
    marked = f"^{word}$"
    return {marked[i : i + PIECE] for i in range(max(1, len(marked) - PIECE + 1))}


def _count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic: Counter[str] = Counter()
        other: Counter[str] = Counter()
        for text, label in zip(batch.text, batch.label):
            (toxic if label else other).update(set().union(*map(word_pieces, set(text.lower().split()))))
        pieces = [*(toxic.keys() | other.keys())]
        yield pd.DataFrame({"piece": pieces, "toxic": [toxic[p] for p in pieces], "other": [other[p] for p in pieces]})


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float
    cache: dict[str, dict[str, float]] = field(default_factory=dict, repr=False)

    def known(self, word: str) -> dict[str, float]:
        """The pieces of a word that have a weight."""
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) >= _CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = {p: self.weights[p] for p in word_pieces(word) if p in self.weights}
        return found

    def document(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """(score, offending sentences as (start, end, score)) of a text."""
        lower = text.lower()
        clean = math.log1p(math.exp(self.bias))  # -log of the chance that a sentence without features is harmless
        if not any(map(self.known, set(lower.split()))):
            return -math.expm1(-clean * len(SENTENCE.findall(text))), []
        harmless, spans = 0.0, []
        for m in SENTENCE.finditer(text):
            pieces: dict[str, float] = {}
            for word in m[0].lower().split():
                pieces |= self.known(word)
            z = self.bias + sum(pieces.values())
            harmless -= np.logaddexp(0, z)
            if z > 0:
                spans.append((m.start(), m.end(), 1 / (1 + math.exp(-z))))
        return -math.expm1(harmless), spans


def _features(index: dict[str, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per example: the number of its sentences, and the features of those that have any."""
    model = SentenceModel(dict.fromkeys(index, 1.0), 0.0)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch.text, batch.label):
                sentences = SENTENCE.findall(text)
                places, ids = [], []
                for k, sentence in enumerate(sentences):
                    own = set().union(*map(model.known, sentence.lower().split()))
                    places += [k] * len(own)
                    ids += [index[p] for p in own]
                rows.append((int(label), len(sentences), places, ids))
            yield pd.DataFrame(rows, columns=["label", "sentences", "places", "ids"])

    return features


def fit_noisy_or(labels: np.ndarray, sentences: np.ndarray, places: list, ids: list, size: int,
                 steps: int = 400, rate: float = 0.1, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of the sentence model, by gradient steps on the documents' likelihood."""
    doc = np.repeat(np.arange(len(labels)), [len(p) for p in places])
    first = np.concatenate([[0], np.cumsum(sentences)[:-1]]).astype(np.int64)
    sentence, row = np.unique(first[doc] + np.concatenate(places).astype(np.int64), return_inverse=True)
    owner = np.searchsorted(first, sentence, "right") - 1
    column = np.concatenate(ids).astype(np.int64)
    plain = sentences - np.bincount(owner, minlength=len(labels))
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = -10.0
    for t in range(1, steps + 1):
        z = w[-1] + np.bincount(row, w[column], len(sentence))
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-w[-1]))
        harmless = -np.bincount(owner, np.logaddexp(0, z), len(labels)) - plain * np.logaddexp(0, w[-1])
        odds = -np.expm1(np.minimum(harmless, -1e-9))  # the documents' scores
        pull = np.where(labels == 1, -(1 - odds) / odds, 1.0)
        each = pull[owner] * p
        slope = np.append(np.bincount(column, each[row], size), each.sum() + (pull * plain).sum() * p0) / len(labels)
        slope[:-1] += shrink * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def train(examples: DataFrame) -> SentenceModel:
    """Fit the sentence model on ``text, label`` rows, few enough for the driver's features."""
    totals = {r.label: r.n for r in examples.groupBy((F.col("label") > 0).alias("label")).agg(F.count("*").alias("n")).collect()}
    n, m = totals.get(True, 0), totals.get(False, 0)
    if not n:
        return SentenceModel({}, -20.0)
    counts = examples.mapInPandas(_count_pieces, "piece string, toxic long, other long").groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate, base = F.col("toxic") / n, (F.col("toxic") + F.col("other")) / (n + m)
    surplus = (rate - base) / F.sqrt(base * (1 - base) / n + 1e-12)
    telling = counts.where((F.col("toxic") >= 3) & (rate > 3 * F.col("other") / max(1, m)) & (surplus > 4))
    index = {r.piece: i for i, r in enumerate(telling.orderBy("piece").collect())}
    if not index:
        return SentenceModel({}, -20.0)
    rows = examples.select("text", "label").mapInPandas(
        _features(index), "label int, sentences long, places array<int>, ids array<int>").toPandas()
    rows = rows[rows.sentences > 0]
    weights, bias = fit_noisy_or((rows.label > 0).to_numpy(int), rows.sentences.to_numpy(), [*rows.places], [*rows.ids], len(index))
    return SentenceModel({p: float(weights[i]) for p, i in index.items()}, bias)


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, score`` and ``offending``, the character spans of the sentences that
    more likely offend than not."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [model.document(t or "") for t in batch.column(1).to_pylist()]
            named = [[dict(zip(("start", "end", "score"), s)) for s in f[1]] for f in found]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array(named, spans)], ["doc_id", "score", "offending"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"doc_id {id_type}, score double, offending array<struct<start:int,end:int,score:double>>")
