"""Token counts of texts, without their tokens.

Arrow functions hand whole batches to the tokenizer and return lengths only. A task takes its
rows in portions of about equal size in bytes. Long texts are cut where a tokenizer never looks
across: before a single space between two other characters. A text is the sum of its pieces, so
each distinct piece is encoded once a task and remembered.

Defined results: null and empty texts have no tokens; repeated rows get equal counts; the file's
truncation and padding are switched off; special strings in a text count as the tokenizer's file
has it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_PORTION = 1 << 20  # characters that a task splits, and encodes, at a time
_KNOWN_PIECES = 500_000
# A piece starts at a single space between two other characters. Other white space stays inside.
_PIECE = re.compile(r"(?:\s+\S*| ?\S+)(?:(?! \S)\s+\S*)*")
_START = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts with a tokenizer of the library ``tokenizers``; its file's content travels to the
    tasks. A tokenizer must start a new token at a space, or leave white space out."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.content = f.read()
        self._start()
        for text in ("one two", "one two  three\n four", "1 2 , a"):
            if self._encode([text])[0] != sum(self._encode(_PIECE.findall(text))):
                raise ValueError("the tokenizer looks across spaces")

    def __getstate__(self) -> str:
        return self.content

    def __setstate__(self, content: str) -> None:
        self.content = content
        self._tokenizer = None

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_str(self.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def _encode(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def counts(self, texts: Iterable[str]) -> list[int]:
        """The number of tokens of every text."""
        totals: list[int] = []
        portion, size = [], 0
        for i, text in enumerate(texts):
            totals.append(0)
            for part in _cut(text):
                portion.append((i, part))
                size += len(part)
                if size >= _PORTION:
                    self._add(portion, totals)
                    portion, size = [], 0
        self._add(portion, totals)
        return totals

    def _add(self, portion: list[tuple[int, str]], totals: list[int]) -> None:
        if self._tokenizer is None:
            self._start()
        split = [_PIECE.findall(part) for _, part in portion]
        if len(self._known) > _KNOWN_PIECES:
            self._known.clear()
        new = [*(set().union(*split) - self._known.keys())]
        self._known.update(zip(new, self._encode(new)))
        for (i, _), pieces in zip(portion, split):
            totals[i] += sum(map(self._known.__getitem__, pieces))


def _cut(text: str) -> Iterator[str]:
    """The text in parts of about a portion, cut where pieces start."""
    start = 0
    while len(text) - start > _PORTION:
        space = _START.search(text, start + _PORTION)
        if not space:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


def token_counts(docs: DataFrame, counter: TokenCounter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = counter.counts(text.as_py() or "" for text in batch.column(2))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
