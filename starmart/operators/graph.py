"""Connected components of a bipartite membership graph (entity -- shared attribute)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", link: str = "link",
                         max_iterations: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its connected component, where two
    nodes are connected when they share a ``link`` value, transitively.

    Every link is replaced by its smallest member, so links with the same smallest member
    become one, and a link that only one node has disappears. Then labels move through the
    links: a link takes the smallest label of its members, a node the smallest label of its
    links, then jumps to its label's own label (pointer jumping), which shortens long chains
    quickly. Links are never expanded into node pairs, so a link shared by a huge number of
    nodes costs one aggregation row, not a quadratic number of edges. Each half round is
    checkpointed to the session's checkpoint folder to cut the lineage; the loop stops when
    the members of every link agree, and fails rather than return unfinished components.
    Returns ``node, component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    given = memberships.select(F.col(node).alias("n"), F.col(link).alias("l")).where(
        F.col("n").isNotNull() & F.col("l").isNotNull()
    )
    smallest = given.groupBy("l").agg(F.min("n").alias("hub"))
    spokes = given.join(smallest, "l").where(F.col("n") != F.col("hub")).select("n", F.col("hub").alias("l"))
    m = spokes.unionByName(spokes.select(F.col("l").alias("n"), "l")).distinct().checkpoint()
    labels = m.groupBy("n").agg(F.min("l").alias("c"))
    for _ in range(max_iterations):
        links = m.join(labels, "n").groupBy("l").agg(F.min("c").alias("lc"), F.max("c").alias("most")).checkpoint()
        if links.where(F.col("lc") < F.col("most")).isEmpty():
            every = nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
            return every.join(labels, "n", "left").select(F.col("n").alias(node), F.coalesce("c", "n").alias("component"))
        stepped = m.join(links, "l").groupBy("n").agg(F.min("lc").alias("c"))
        targets = stepped.select(F.col("n").alias("c"), F.col("c").alias("cc"))
        labels = stepped.join(targets, "c").select("n", F.col("cc").alias("c")).checkpoint()
    raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
