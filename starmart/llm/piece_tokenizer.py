"""Encoding and decoding with a SentencePiece BPE model, in vectorised merge rounds.

Each word that a task hasn't met yet lies as a segment in one flat array of symbols. A round
looks up the rank of every neighbouring pair, takes the best rank of each segment, merges the
leftmost such pairs of all segments at once and closes the gaps, until no pair is left. The
result equals the library's, which merges one pair after another: all places of a pair are
merged in one round only if no better pair can arise from the merged piece, else the leftmost.
Characters without a piece become bytes.

Words are cut where no piece of the model can span. Defined results: null and empty texts
have no ids and decode to the empty text; repeated rows get equal ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.iinfo(np.int32).max
_OTHER = 1 << 24  # symbols from here on are characters outside the vocabulary
_CACHED_WORDS = 200_000
_SLICE = 500_000  # characters encoded at a time
_ROWS = 500  # rows that a task hands on at a time


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, _ROWS) for batch in batches for k in range(0, len(batch), _ROWS))


class PieceTokenizer:
    """The vocabulary of a BPE model with byte fallback, identity normalisation and a space
    added in front; it travels to the tasks, the model file doesn't."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.silent = [i for i in range(size) if model.is_control(i)]
        self.unknown = model.unk_id()
        self.normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = [model.get_score(i) for i in range(size)]
        if len(self.bytes) < 256 or any(SPACE in self.pieces[i].lstrip(SPACE) for i in self.normal):
            raise ValueError("only models with byte fallback and without pieces across words are supported")
        self._cache: dict[str, bytes] | None = None

    def __getstate__(self) -> dict:
        names = ("pieces", "bytes", "silent", "unknown", "normal", "scores")
        return {n: self.__dict__[n] for n in names} | {"_cache": None}

    def _prepare(self) -> None:
        """Tables that a task builds once: symbols of characters, and the pairs that merge."""
        self._cache = {}
        symbol = {self.pieces[i]: i for i in self.normal}
        own = np.array(self.scores)[self.normal]
        ranks = dict(zip(self.normal, np.unique(-own, return_inverse=True)[1].tolist()))
        letters = {c for i in self.normal for c in self.pieces[i]}
        self._letters = np.arange(0x110000, dtype=np.int64) + _OTHER
        for c in letters:
            symbol.setdefault(c, _OTHER + ord(c))
            self._letters[ord(c)] = symbol[c]
        pairs = []
        for i in self.normal:
            p = self.pieces[i]
            for k in range(1, len(p)):
                a, b = symbol.get(p[:k]), symbol.get(p[k:])
                if a is not None and b is not None:
                    pairs.append((a << 26 | b, ranks[i], i, a, b))
        pairs.sort()
        keys, rank, merged, left, right = (np.array(x, np.int64) for x in zip(*pairs))
        self._keys, self._rank, self._merged = keys, rank.astype(np.int32), merged
        # a merged piece is settled if no pair with it has a better rank, and no other piece has its rank
        best = np.full(len(self.pieces), NONE, np.int64)
        for side in (left, right):
            known = side < _OTHER
            np.minimum.at(best, side[known], rank[known])
        shared = np.bincount([*ranks.values()]) > 1
        self._settled = np.zeros(len(self.pieces), bool)
        for i, r in ranks.items():
            self._settled[i] = best[i] > r and not shared[r]
        alone = "" if any("\n" in self.pieces[i] for i in self.normal) else "\n"
        self._words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}" if alone else ""))

    def _lookup(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NONE where it doesn't merge."""
        key = a << 26 | b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        hit = self._keys[at] == key
        return np.where(hit, self._rank[at], NONE), self._merged[at]

    def _merge(self, words: list[str]) -> list[bytes]:
        """The ids of every word, as int32 bytes."""
        symbols = self._letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        segment = np.repeat(np.arange(len(words)), [*map(len, words)])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NONE, np.int32)
        merged = np.zeros(len(symbols), np.int64)
        rank[:-1], merged[:-1] = self._lookup(symbols[:-1], symbols[1:])
        rank[:-1][segment[:-1] != segment[1:]] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(symbols))
            each = np.repeat(best, lengths)
            ended = each == NONE
            if ended.any():  # segments without a pair leave the arrays
                done.append((segment[ended], symbols[ended]))
                symbols, segment, rank, merged, each = (x[~ended] for x in (symbols, segment, rank, merged, each))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == each)
            first = np.diff(segment[at], prepend=-1) != 0
            runs = np.diff(at, prepend=-2) != 1  # of places that overlap, every other one from the left
            odd = (at - at[runs][np.cumsum(runs) - 1]) % 2 == 1
            at = at[first | (self._settled[merged[at]] & ~odd)]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            stale = np.zeros(len(symbols) + 1, bool)  # pairs of which a side has changed
            stale[at] = stale[at - 1] = True
            stale[:-2] |= stale[1:-1] & ~keep[1:]
            symbols, segment, rank, merged, stale = (x[keep] for x in (symbols, segment, rank, merged, stale[:-1]))
            inner = np.flatnonzero(stale)
            rank[inner] = NONE
            inner = inner[inner < len(symbols) - 1]
            inner = inner[segment[inner] == segment[inner + 1]]
            rank[inner], merged[inner] = self._lookup(symbols[inner], symbols[inner + 1])
        segment, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(segment, kind="stable")
        segment, symbols = segment[order], symbols[order]
        other = np.flatnonzero(symbols >= _OTHER)
        if len(other):
            spelled = [[self.bytes[b] for b in chr(s - _OTHER).encode()] for s in symbols[other].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[other] = [*map(len, spelled)]
            segment, wide = np.repeat(segment, times), np.repeat(symbols, times)
            wide[wide >= _OTHER] = np.concatenate(spelled)
            symbols = wide
        ids = symbols.astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(segment, np.arange(len(words) + 1))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as int32 bytes."""
        if self._cache is None:
            self._prepare()
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < _SLICE:
                text = texts[at]
                split.append(self._words.findall(SPACE + text.replace(" ", SPACE)) if text else [])
                size += len(text) + 1
                at += 1
            if len(self._cache) > _CACHED_WORDS:
                self._cache.clear()
            new = [*(set().union(*split) - self._cache.keys())]
            if new:
                self._cache.update(zip(new, self._merge(new)))
            out += [b"".join(map(self._cache.__getitem__, words)) for words in split]
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of every list of ids."""
        table = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in self.bytes.items():
            table[i] = bytes([b])
        for i in self.silent:
            table[i] = b""
        table[self.unknown] = " ⁇ ".encode()
        texts = [b"".join(map(table.__getitem__, own)) for own in ids]
        spaced = [bool(own) and self.pieces[own[0]].startswith(SPACE) for own in ids]
        return [(t[1:] if cut else t).decode("utf-8", "replace") for t, cut in zip(texts, spaced)]


def encode_documents(docs: DataFrame, tokenizer: PieceTokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids = tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """``doc_id, ids, text`` of the rows of ``doc_id, ids``."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = tokenizer.decode([ids or [] for ids in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
