"""Quality classifier: a linear support vector machine on n-gram indicators scaled by naive
Bayes log-count ratios, fitted by dual coordinate descent.

The n-grams are single words, one to three neighbouring word shapes (``de%%%`` has the shape
``a%%%``), and the mark of a word said three times in a row. A document has an n-gram or
hasn't; how often doesn't count. Margins become chances by a logistic curve that is fitted on
examples which the machine hasn't seen.

Training reads a bounded number of labelled examples; scoring covers whole texts. Defined
results: null and empty texts have no n-gram and get the score of the bias alone; with one
class of examples only, every document gets its share; repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound on the labelled documents that the driver fits the machine on; all of their n-grams count.
MAX_EXAMPLES = 10_000
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_CACHED_WORDS = 300_000
_shapes: dict[str, str] = {}


def _case(m: re.Match) -> str:
    run = m[0]
    return "a" if run.islower() else "A" if len(run) == 1 else "AA" if run.isupper() else "Aa"


def word_shape(word: str) -> str:
    """A word with its letters reduced to their case and its digits to one."""
    shape = _shapes.get(word)
    if shape is None:
        if len(_shapes) >= _CACHED_WORDS:
            _shapes.clear()
        shape = _shapes[word] = _DIGITS.sub("0", _LETTERS.sub(_case, word))
    return shape


def ngrams(text: str) -> set:
    """The distinct n-grams of a text: strings for words, tuples for shapes."""
    words = text.split()
    shapes = [*map(word_shape, words)]
    found: set = set(words)
    found.update(zip(shapes), zip(shapes, shapes[1:]), zip(shapes, shapes[1:], shapes[2:]))
    if any(a == b == c for a, b, c in zip(words, words[1:], words[2:])):
        found.add(("again", "again", "again", "again"))
    return found


def _name(gram: str | tuple) -> str:
    return gram if isinstance(gram, str) else "\t" + "\t".join(gram)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch.text, batch.label):
            counts[label > 0].update(ngrams(text))
        grams = [*(counts[0].keys() | counts[1].keys())]
        yield pd.DataFrame({"gram": [*map(_name, grams)], "low": [counts[0][g] for g in grams], "high": [counts[1][g] for g in grams]})


def _indicators(index: dict) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def indicators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "ids": [[index[g] for g in ngrams(t) if g in index] for t in batch.text]})

    return indicators


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: np.ndarray,
                            rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Weights of the machine with the least hinge loss, each row's weighed by ``cost``, plus
    half the weights' squares; the last weight is the bias. Rows list their indicators, which
    count ``scale``; every step solves for the multiplier of one row."""
    w = np.zeros(len(scale) + 1)
    alpha = np.zeros(len(rows))
    values = [np.append(scale[r], 1.0) for r in rows]
    places = [np.append(r, len(scale)) for r in rows]
    norms = [float(v @ v) for v in values]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slack = labels[i] * float(w[places[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                w[places[i]] += (new - alpha[i]) * labels[i] * values[i]
                alpha[i] = new
    return w


def _logistic(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into chances, by Newton steps from a weak prior."""
    x = np.column_stack([margins, np.ones(len(margins))])
    theta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (theta - [1.0, 0.0])
        theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return float(theta[0]), float(theta[1])


@dataclass
class QualityModel:
    weights: dict
    bias: float
    slope: float
    offset: float

    def score(self, text: str) -> float:
        weights = self.weights
        margin = self.bias + sum(weights[g] for g in ngrams(text) if g in weights)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def train(examples: DataFrame, least: int = 5, cost: float = 0.1) -> QualityModel:
    """Fit the classifier on ``text, label`` rows, few enough for the driver's indicators.
    N-grams count if at least ``least`` examples have them."""
    counts = examples.mapInPandas(_count, "gram string, low long, high long").groupBy("gram").agg(
        F.sum("low").alias("low"), F.sum("high").alias("high"))
    total = F.col("low") + F.col("high")
    kept = counts.where(total >= least).orderBy("gram").toPandas()
    grams = [tuple(g[1:].split("\t")) if g.startswith("\t") else g for g in kept.gram]
    index = {g: i for i, g in enumerate(grams)}
    rows = examples.select("text", "label").mapInPandas(_indicators(index), "label int, ids array<int>").toPandas()
    labels = np.where(rows.label > 0, 1.0, -1.0)
    if len({*labels}) < 2:
        return QualityModel({}, 0.0, 0.0, 30.0 if len(rows) == 0 or labels[0] > 0 else -30.0)
    ids = [np.asarray(r, np.int64) for r in rows.ids]
    high, low = kept.high.to_numpy(float) + 1, kept.low.to_numpy(float) + 1
    ratios = np.log(high / high.sum()) - np.log(low / low.sum())
    tuned = np.arange(len(ids)) % 5 == 0  # for the logistic curve
    if len({*labels[~tuned]}) < 2:
        tuned[:] = False
    share = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    own = np.flatnonzero(~tuned)
    w = dual_coordinate_descent([ids[i] for i in own], ratios, labels[own], cost * 0.5 / share[own])
    margins = np.array([w[-1] + float(w[r] @ ratios[r]) for r in ids])
    seen = tuned if tuned.any() else ~tuned
    slope, offset = _logistic(margins[seen], labels[seen] > 0)
    scaled = w[:-1] * ratios
    return QualityModel({g: float(scaled[i]) for g, i in index.items() if scaled[i]}, float(w[-1]), slope, offset)


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; 1 is the best quality."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")
