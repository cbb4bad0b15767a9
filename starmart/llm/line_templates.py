"""Line deduplication by a template tree, with DataFrame functions only.

Every line of at least five words is parsed to a fixed depth: by its number of words, then by
its first three words, numbers masked. In the leaf so reached, the most frequent line is the
template. Lines that agree with it in seven tenths of their words are its instances, and the
words in which they differ are variable. The most frequent of the lines left is the next
template, until no line is left. A template that recurs across documents stays in the document
with the smallest id and is dropped from all others, so a text that was copied whole survives
once.

Lines are first grouped by hashes alone, a row per task and distinct line, however often a
line occurs. Their words are read only in leaves that hold several distinct lines and more than
one document. Defined results: a null text is empty and stays empty; shorter and empty lines
always stay; a line that one document repeats stays there; documents that share an id count
as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import WHITE_SPACE, stored, text_or_empty

#: Size of the set of leaves that is sent to all tasks, in numbers of 64 bits.
LEAF_SET = 1 << 18


def parsed_lines(docs: DataFrame, least_words: int = 5, depth: int = 3) -> DataFrame:
    """``doc_id, line, leaf, words`` of every line long enough: its number, a hash of its leaf
    and its words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    masked = F.trim(F.regexp_replace(F.regexp_replace("content", "[0-9]+", "0"), WHITE_SPACE, " "))
    words = lines.select("doc_id", "line", F.split(masked, " ").alias("words")).where(F.size("words") >= least_words)
    return words.select("doc_id", "line", F.xxhash64(F.size("words"), F.slice("words", 1, depth)).alias("leaf"), "words")


def in_leaves(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """The lines in ``leaves``, and by chance all lines of some other leaves: the set has a fixed
    size, so that it fits every task however many leaves there are."""
    place = F.pmod(F.shiftright("leaf", 6), F.lit(LEAF_SET)).cast("int")
    bits = [0] * LEAF_SET
    for r in leaves.groupBy(place.alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(leaf & 63 AS int)))").alias("bits")).collect():
        bits[r.place] = r.bits
    known = lines.sparkSession.createDataFrame([(bits,)], "bits array<long>")
    return lines.join(F.broadcast(known), F.getbit(F.get("bits", place), F.col("leaf").bitwiseAND(F.lit(63)).cast("int")) == 1, "left_semi")


def with_templates(lines: Column, alike: float, id_type: str) -> Column:
    """The lines of a leaf, most frequent first, each with the ``whole`` of its template."""

    def add(done: Column, line: Column) -> Column:
        same = lambda t: F.size(F.filter(F.zip_with(t.words, line.words, lambda x, y: x == y), lambda s: s))
        taken_by = F.get(F.filter(done, lambda t: t.words.isNotNull() & (same(t) >= alike * F.size(line.words))), F.lit(0)).whole
        # only templates keep their words; the array of one makes Spark search once
        return F.concat(done, F.transform(F.array(taken_by), lambda t: F.struct(
            line.whole.alias("whole"), line["first"].alias("first"), line["last"].alias("last"),
            F.coalesce(t, line.whole).alias("template"), F.when(t.isNull(), line.words).alias("words"))))

    none = F.array().cast(f"array<struct<whole:bigint,first:{id_type},last:{id_type},template:bigint,words:array<int>>>")
    return F.aggregate(lines, none, add)


def recurring(texts: DataFrame, lines: DataFrame, alike: float = 0.7) -> DataFrame:
    """``leaf, whole, first_doc`` of the lines whose template occurs in several documents."""
    ends = [F.min("first").alias("first_doc"), F.max("last").alias("last_doc")]
    distinct = lines.groupBy("leaf", "whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    leaves = distinct.groupBy("leaf").agg(F.count("*").alias("n"), F.any_value("whole").alias("whole"), *ends)
    # a leaf of a single document has nothing that recurs
    leaves = stored(leaves.where("first_doc <> last_doc"))
    worded = in_leaves(parsed_lines(texts), leaves.where("n > 1"))
    worded = worded.select("doc_id", "leaf", F.xxhash64("words").alias("whole"), F.transform("words", lambda w: F.hash(w)).alias("words"))
    worded = worded.groupBy("leaf", "whole").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.any_value("words").alias("words"))
    groups = worded.groupBy("leaf").agg(F.collect_list(F.struct("n", "whole", "first", "last", "words")).alias("lines")).where(F.size("lines") > 1)
    id_type = lines.schema["doc_id"].dataType.simpleString()
    rows = groups.select("leaf", F.inline(with_templates(F.sort_array("lines", asc=False), alike, id_type)))
    spread = rows.groupBy("leaf", "template").agg(F.collect_list("whole").alias("wholes"), *ends).where("first_doc <> last_doc")
    return leaves.where("n = 1").select("leaf", "whole", "first_doc").unionByName(
        spread.select("leaf", F.explode("wholes").alias("whole"), "first_doc"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, text`` without recurring lines, ``n_lines, n_dropped``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    lines = stored(parsed_lines(texts).select("doc_id", "line", "leaf", F.xxhash64("words").alias("whole")))
    dropped = lines.join(recurring(texts, lines), ["leaf", "whole"]).where("doc_id <> first_doc")
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    rows = texts.join(dropped, "doc_id", "left").select("doc_id", "dropped", "text", F.split("text", "\n").alias("all"))
    places = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(places, lambda i: F.get("all", i)), "\n")
    return rows.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"), F.size("all").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
