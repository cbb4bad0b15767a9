"""A manifest of a dataset: one hash for all of it, one for each group, and a proof per row.

Every row is a leaf of its group's tree; the groups' hashes are the leaves of a top tree. In
both, each 16 consecutive nodes become one, until one is left.

1. Row ids are gathered into bitmaps of 32,768 ids, built in part before the shuffle. Their
   counts, added up over a group, form a directory, so a row's place in its tree is a count of
   bits instead of a sort of all rows.
2. A place names a run of 16 nodes and a slot in it. Runs are filled by key, hashed, and take
   their own places one level up.
3. On the way back each node hands its path to the nodes below: the hashes before and after it
   in every run up to the root. A row whose hash doesn't lead to the root along its path has
   changed.

Defined results: a null value is hashed as ``-``; a null group comes first, as do null ids
within a group; rows under one id are ordered by their hashes; an empty table has no rows and
no root. Extra columns don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

FAN = 16
_BITS = 15  # of an id, within its bitmap
_PART = 24  # of a bitmap's number, within its part of the directory
_NO_ID = -(1 << 50)  # number of the bitmap of null ids, below all others
_PATH = "array<struct<before:string,after:string>>"
_TOP = "top"  # name of the groups' own tree


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: dict[str, Column]) -> Column:
    """Hash of a row's values, each with its length in bytes, so that no two rows share a text."""
    texts = [c.cast("string") for c in columns.values()]
    return digest(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ])


def _running_total(n: str, within: list[str], order: str) -> Column:
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(rows), F.lit(0))


def id_directory(rows: DataFrame) -> DataFrame:
    """The bitmaps of the rows of ``tree, id``: ``tree, bitmap, n, bits, start``.

    ``start`` is the number of rows of the tree in earlier bitmaps. It is added up within parts
    of at most 2^24 bitmaps and then over the parts, so that no task holds a large tree whole.
    """
    bitmaps = rows.groupBy("tree", _bitmap("id").alias("bitmap")).agg(
        F.count("*").alias("n"), F.bitmap_construct_agg(F.col("id").bitwiseAND((1 << _BITS) - 1)).alias("bits")
    ).withColumn("part", F.shiftright("bitmap", _PART))
    parts = bitmaps.groupBy("tree", "part").agg(F.sum("n").alias("n")).select(
        "tree", "part", _running_total("n", ["tree"], "part").alias("before"))
    return bitmaps.join(parts, ["tree", "part"]).select(
        "tree", "bitmap", "n", "bits", (F.col("before") + _running_total("n", ["tree", "part"], "bitmap")).alias("start"))


def _bitmap(id_col: str) -> Column:
    return F.coalesce(F.shiftright(id_col, _BITS), F.lit(_NO_ID))


def _rank(bits: Column, id_col: str) -> Column:
    """How many ids of the bitmap are smaller."""
    at = F.col(id_col).bitwiseAND((1 << _BITS) - 1).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), at.bitwiseAND(7)) - 1
    return F.bitmap_count(F.substring(bits, F.lit(1), F.shiftright(at, 3))) + F.bit_count(byte.bitwiseAND(below))


def placed(rows: DataFrame) -> DataFrame:
    """The rows of ``tree, id, hash, row`` with ``size``, the number of rows of their
    tree, and ``place`` in it, from 0."""
    directory = stored(id_directory(rows))
    sizes = directory.groupBy("tree").agg(F.sum("n").alias("size"))
    found = rows.withColumn("bitmap", _bitmap("id")).join(directory, ["tree", "bitmap"])
    once = F.col("n") == F.bitmap_count("bits")
    alone = found.where(once).withColumn("place", F.col("start") + _rank(F.col("bits"), "id"))
    # ids that are missing or repeated can't be told apart by bits
    order = Window.partitionBy("tree", "bitmap").orderBy("id", "hash")
    repeated = found.where(~once).withColumn("place", F.col("start") + F.row_number().over(order) - 1)
    return alone.unionByName(repeated).drop("bitmap", "n", "bits", "start").join(sizes, "tree")


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level of the trees of ``tree, size, place, hash, row``, lowest first, and
    ``tree, hash`` of the roots. The lowest runs keep the ``row`` of each leaf."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    runs, nodes, kept = [], leaves, ["row"]
    roots = leaves.where("size = 1").select("tree", "hash")
    while largest > 1:
        slots = F.array_sort(F.collect_list(F.struct((F.col("place") % FAN).alias("slot"), "hash", *kept)))
        filled = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("run")).agg(slots.alias("slots"))
        runs.append(stored(filled.withColumn("hash", digest(F.array_join(F.col("slots.hash"), "")))))
        nodes = runs[-1].select("tree", F.ceil(F.col("size") / FAN).alias("size"), F.col("run").alias("place"), "hash")
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "hash"))
        largest, kept = -(-largest // FAN), []
    return runs, roots


def _paths(leaves: DataFrame, runs: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, hash, row, path`` of every leaf; ``above`` holds ``tree, path`` of the roots."""
    found, nodes = leaves.where("size = 1").join(above, "tree").select("tree", "hash", "row", "path"), None
    for level in reversed(runs):
        filled = level.where(F.col("size") <= FAN).join(above, "tree")
        if nodes is not None:
            filled = filled.unionByName(level.where(F.col("size") > FAN).join(nodes, ["tree", "run"]))
        hashes = F.col("slots.hash")
        step = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice(hashes, F.col("at") + 2, F.lit(FAN)), "").alias("after"),
        )
        slots = filled.select("tree", "run", "slots", "path", F.posexplode("slots").alias("at", "leaf"))
        path = F.concat(F.array(step), "path").alias("path")
        if level is runs[0]:
            return found.unionByName(slots.select("tree", "leaf.hash", "leaf.row", path))
        nodes = slots.select("tree", (F.col("run") * FAN + F.col("at")).alias("run"), path)
    return found


def _numbered(groups: DataFrame) -> DataFrame:
    """``tree, hash`` of the groups as leaves of one tree, in the order of ``tree``."""
    ordered = stored(groups.repartitionByRange("tree").sortWithinPartitions("tree").select(
        "tree", "hash", F.monotonically_increasing_id().alias("id")))
    # the upper bits of such an id name the task, the lower 33 count its rows
    tasks = ordered.groupBy(F.shiftright("id", 33).alias("task")).agg(F.count("*").alias("n"))
    starts = tasks.select("task", _running_total("n", [], "task").alias("start"), F.sum("n").over(Window.partitionBy()).alias("size"))
    return ordered.join(starts, F.shiftright("id", 33) == F.col("task")).select(
        F.lit(_TOP).alias("tree"), "size", (F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("place"), "hash",
        F.struct(F.col("tree").alias("group")).alias("row"))


def manifest(rows: DataFrame) -> DataFrame:
    """Hashes and proofs of ``rows`` (``group string, id long, leaf string`` and more columns,
    which can be of any type but map).

    Adds ``subroot``, the hash of the row's group; ``root``, that of all groups; and ``path``, the
    hashes before and after the row's own in each run from the leaf up to the root.
    """
    own = [c for c in rows.columns if c not in ("group", "leaf")]
    # null comes before all texts, also before the empty one
    tree = F.coalesce(F.concat(F.lit("."), "group"), F.lit(""))
    leaves = stored(placed(stored(rows.select(tree.alias("tree"), "id", F.col("leaf").alias("hash"), F.struct(*own).alias("row")))))
    runs, subroots = _levels(leaves)
    groups = stored(_numbered(subroots))
    top_runs, top = _levels(groups)
    # one row for the whole dataset
    root = F.broadcast(stored(top.select("tree", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))))
    above = stored(_paths(groups, top_runs, root.drop("root")).join(root.drop("path"), "tree").select(
        F.col("row.group").alias("tree"), F.col("hash").alias("subroot"), "root", "path"))
    return _paths(leaves, runs, above.select("tree", "path")).join(above.drop("path"), "tree").select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("group"), F.col("hash").alias("leaf"),
        "row.*", "subroot", "root", "path")


def proof(path: str = "path") -> Column:
    """Hash of all hashes that a row's proof names."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, F.col(leaf), lambda node, step: digest(step.before, node, step.after))
