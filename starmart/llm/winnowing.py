"""Document fingerprints by winnowing, with DataFrame functions only.

A k-gram starts at every character that isn't white space. It reads on for up to four
characters of the word, then for up to four more of the same or the next word, so an edit
disturbs the k-grams around it and no others, with or without spaces between words. In every
window of four k-grams the smallest hash is chosen, the rightmost of equals, by pairing
neighbours twice: each place then holds the least of the four from there on. A chosen hash
keeps its position in its lower bits. Any run of five words, or of eleven characters besides
white space, that two texts share therefore leaves a common fingerprint.

Defined results: a null text is empty and has no fingerprint; two texts without fingerprint
are alike (1), one without is unlike any other (0); k-grams at the end of a text are shorter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.common import WHITE_SPACE, shuffle_partitions, text_or_empty

#: Group 1 is the k-gram that starts at the matched character.
GRAM = r"(?=([^ ]{1,4}+ ?+[^ ]{0,4}+))[^ ]"
#: Lower bits of a chosen value: its position, counted down, so that the rightmost wins. An array
#: in a Spark row holds fewer than 2^28 numbers, so no position reaches the hash.
PLACES = 28
_LAST = (1 << PLACES) - 1


def _paired(name: str, distance: int, joined) -> Column:
    """Each element with the one ``distance`` further on; none there counts as null."""
    values = F.col(name)
    return F.zip_with(values, F.slice(values, F.lit(1 + distance), F.size(values)), joined)


def with_prints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with an array of chosen values for every text: ``texts`` names the new column of
    each text column. ``hashes`` and ``positions`` take the values apart."""
    steps = [
        lambda t, c: F.regexp_extract_all(F.trim(F.regexp_replace(text_or_empty(t), WHITE_SPACE, " ")), F.lit(GRAM), F.lit(1)),
        lambda t, c: F.transform(c, lambda g, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(g), PLACES + 1), PLACES) + (F.lit(_LAST) - i)),
        lambda t, c: _paired(c, 1, lambda x, y: F.least(x, y)),
        lambda t, c: _paired(c, 2, lambda x, y: F.least(x, y)),
        lambda t, c: F.array_distinct(c),
    ]
    for step in steps:
        rows = rows.withColumns({column: step(text, column) for text, column in texts.items()})
    return rows


def hashes(prints: Column) -> Column:
    return F.transform(prints, lambda x: F.shiftright(x, PLACES))


def positions(prints: Column) -> Column:
    """Places of the fingerprints, in characters besides white space from the start of the text."""
    return F.transform(prints, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints."""
    common, both = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(common / both)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, hashes, positions``."""
    rows = with_prints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), {"text": "prints"})
    return rows.select("doc_id", hashes(F.col("prints")).alias("hashes"), positions(F.col("prints")).alias("positions"))


def in_blocks(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with columns ``block`` and ``guest``: blocks of neighbouring ids, each followed
    by a copy of the row that comes next (``guest``; after the last row, the first), so that a
    row finds its successor inside its block. Only the blocks' first ids pass the driver."""
    blocks = 4 * shuffle_partitions(docs.sparkSession)
    key = F.col(id_col)
    cuts = docs.agg(F.min(key).alias("least"), F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 100 * blocks).alias("cuts")).first()
    firsts = sorted({cuts.least, *(cuts.cuts or [])} - {None}) or [0]
    step = max(1, int(len(firsts) ** 0.5))
    as_array = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    # two short searches instead of one through all cuts
    group = F.greatest(F.lit(1), F.size(F.filter(as_array(firsts[::step]), lambda b: b <= key)))
    near = F.slice(as_array(firsts), (group - 1) * step + 1, F.lit(step))
    own = (group - 1) * step + F.size(F.filter(near, lambda b: b <= key))
    before = F.when(key == firsts[0], len(firsts)).when(F.array_contains(near, key), F.col("own_block") - 1)
    places = F.array(F.struct(F.col("own_block").alias("block"), F.lit(0).alias("guest")), F.struct(before.alias("block"), F.lit(1).alias("guest")))
    return docs.withColumn("own_block", own).withColumn("place", F.explode(F.filter(places, lambda p: p.block.isNotNull()))).select(
        *docs.columns, "place.block", "place.guest")


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints survive an edit that replaces the last quarter of a text by the
    start of the next document. Per row: ``doc_id, n_chars, edited, prints, edited_prints``
    (hashes), ``near_edited, near_next``."""
    rows = in_blocks(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")), "doc_id")
    order = Window.partitionBy("block").orderBy("guest", "doc_id")
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = rows.withColumn("next_text", F.lead("text").over(order))
    rows = rows.select("doc_id", "block", "guest", "text", n.cast("long").alias("n_chars"), F.concat(
        F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter)).alias("edited"))
    rows = with_prints(rows, {"text": "prints", "edited": "edited_prints"})
    rows = rows.withColumns({"prints": hashes(F.col("prints")), "edited_prints": hashes(F.col("edited_prints"))})
    rows = rows.withColumn("next_prints", F.lead("prints").over(order)).where("guest = 0")
    return rows.select(
        "doc_id", "n_chars", "edited", "prints", "edited_prints",
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
