"""Mixing sources to target weights: how often each document is repeated so that every
source contributes its share of the words.

The words of each source are summed once. From its target share follows a repetition rate;
every document is then taken ``floor(rate)`` times, plus once more with a probability equal
to the rate's fraction, drawn from a hash of its id. A few very long documents could carry a
source far off its target, so those with a notable part of its words share one draw: ordered by
size, they are picked at even steps from a hashed start. Each still has the same chance.

Only one row per source passes through the driver. Defined results: a null text has no
words, a null source is a source of its own, an empty table gives an empty result, and rows
repeated under one id share the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.common import WORD, stored, text_or_empty

#: A document with at least one part in this many of its source's words counts as long. The others
#: together stray from a source's target by about 1% of the source's words at most.
LONG = 2000


def word_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size``: the number of words of every document."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"),
    )


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Divide the sum of ``sizes`` by ``weights``, none above ``most`` times its own size; what
    a full source can't take goes to the others by their weights."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * per_weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _draw(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, fraction``.

    Sources in order of their names, null last, take the ``weights`` in turn.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = share_out([r.n for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    rows = []
    for r, target in zip(totals, targets):
        rate = min(float(most), target / r.n) if r.n else 0.0
        rows.append((r.source, r.n, target, int(rate), rate - int(rate)))
    return sizes.sparkSession.createDataFrame(rows, "source string, source_size long, target double, whole int, fraction double")


def with_rates(rows: DataFrame, rates: DataFrame, source_col: str = "source") -> DataFrame:
    """``rows`` as ``d`` beside the rates of their sources as ``r``; the rates hold one row per
    source, which the driver has just built, so they are broadcast."""
    return rows.alias("d").join(F.broadcast(rates.alias("r")), F.col(f"d.{source_col}").eqNullSafe(F.col("r.source")))


def long_draws(sizes: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``source, doc_id, more``: whether each document that holds at least one part in
    :data:`LONG` of its source's words is taken once more. That is at most :data:`LONG` rows a source."""
    long = with_rates(sizes, rates).where((F.col("d.size") > 0) & (F.col("d.size") * LONG >= F.col("r.source_size")))
    ids = long.groupBy("r.source", "d.doc_id", "r.fraction").agg(F.max("d.size").alias("size"))
    source = Window.partitionBy("source")
    start = _draw(F.bit_xor(F.xxhash64("doc_id")).over(source), F.lit(seed))
    place = F.row_number().over(source.orderBy("size", F.xxhash64("doc_id", F.lit(seed))))
    ids = ids.withColumns({"start": start, "place": place})
    steps = lambda n: F.floor(n * F.col("fraction") + F.col("start"))
    return ids.select("source", "doc_id", (steps(F.col("place")) > steps(F.col("place") - 1)).alias("more"))


def with_copies(rows: DataFrame, sizes: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``rows`` with a struct ``mix of it``: the rates of their source and ``copies``, how often
    each is taken. ``sizes`` is read twice, so store it first."""
    rates = source_rates(sizes)
    draws = F.broadcast(long_draws(sizes, rates, seed).alias("l"))
    doc_id = F.col(f"d.{id_col}")
    both = with_rates(rows, rates, source_col).join(
        draws, F.col(f"d.{source_col}").eqNullSafe(F.col("l.source")) & doc_id.eqNullSafe(F.col("l.doc_id")), "left")
    more = F.coalesce(F.col("l.more"), _draw(doc_id, F.lit(seed)) < F.col("r.fraction"))
    return both.select("d.*", F.struct("r.*", (F.col("r.whole") + more.cast("int")).alias("copies")).alias("mix of it"))


def mixing_plan(docs: DataFrame, **columns: str) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken, copies``."""
    sizes = stored(word_sizes(docs, **columns))
    mixed = with_copies(sizes, sizes).select("doc_id", "size", "mix of it.*")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    sizes = stored(word_sizes(docs, id_col, text_col, source_col))
    mixed = with_copies(docs, sizes, id_col, source_col)
    copy = F.explode(F.array_repeat(F.lit(True), F.col("mix of it.copies")))
    return mixed.withColumn("copy of it", copy).drop("mix of it", "copy of it")
