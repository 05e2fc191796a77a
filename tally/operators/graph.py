"""Iterative graph algorithms as DataFrame joins and aggregates.

Graphs are an edge DataFrame ``(src, dst)`` of string ids and a node DataFrame ``(id)``. Iterations
checkpoint to the shared checkpoint folder every few rounds, which cuts lineage and keeps a lost
executor from replaying the whole history. The only values that reach the driver are single numbers
used to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tally.operators.joins import splittable


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iter: int = 200,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly; ranks sum to 1.

    Iterates ``r(v) = c + d * sum_{u->v} r(u) / outdeg(u)``, where ``c`` shares out evenly all rank that no
    link passes on. As every step keeps the sum at 1, the steps only have to settle how rank is spread, not
    how much of it there is. Nodes without outgoing links pass nothing on, so the steps leave them out; one
    last step over all links ranks every node. Stops when no rank changed by more than ``tol`` relative in
    one step; raises ``RuntimeError`` if that takes more than ``max_iter`` steps.

    Each step is one job: the new ranks are checkpointed (cutting lineage, so plans stay small and a
    lost executor replays one step at most) while observed metrics measure the largest change and the rank
    passed on in the same pass. Links join numbers instead of text ids and are cached by source in sorted
    order, so a step shuffles ranks and per-target contributions but never the links.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    numbered = (
        nodes.select("id").join(out.withColumnRenamed("src", "id"), "id", "left")
        .select("id", "outdeg", F.monotonically_increasing_id().alias("node"))
        .checkpoint(eager=True)
    )
    n = numbered.count()
    n_parts = _link_partitions(edges)
    links = _numbered_links(numbered, edges).repartition(n_parts, "src").sortWithinPartitions("src").persist()
    try:
        # ``passed`` is the share of its rank that a node's links pass on to nodes: all, unless links leave the graph.
        sources = links.groupBy(F.col("src").alias("node"), "outdeg").agg((F.count(F.lit(1)) / F.col("outdeg")).alias("passed"))
        state, seen = _observed_ranks(sources.withColumn("rank", F.lit(1.0 / n)))
        onward = links.where("onward")
        for _ in range(max_iter):
            even = (1.0 - damping * (seen.get("passed") or 0.0)) / n
            stepped = state.join(_incoming(state, onward), "node", "left").select(
                "node", "outdeg", "passed",
                (F.lit(even) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("prev"),
            )
            state, seen = _observed_ranks(stepped, F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")))
            if seen.get("change") is None or seen["change"] < tol:
                break
        else:
            raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
        even = (1.0 - damping * (seen.get("passed") or 0.0)) / n
        return numbered.join(_incoming(state, links), "node", "left").select(
            "id", (F.lit(even) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank")
        ).checkpoint(eager=True)
    finally:
        links.unpersist()


def _link_partitions(edges: DataFrame, links_per_partition: int = 50_000) -> int:
    """Partitions of the cached links: as many as other shuffles have, but fewer for a small graph. Explicit
    repartitioning is not coalesced by adaptive execution, so it is sized here."""
    session = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(session, -(-edges.count() // links_per_partition)))


def _numbered_links(numbered: DataFrame, edges: DataFrame) -> DataFrame:
    """``(src, dst, outdeg, onward)``: edges between node numbers, with the number of links of ``src`` and
    whether ``dst`` has any."""
    sources = numbered.where(F.col("outdeg").isNotNull()).select(F.col("id").alias("src"), F.col("node").alias("source"), "outdeg")
    targets = numbered.select(F.col("id").alias("dst"), F.col("node").alias("target"), F.col("outdeg").isNotNull().alias("onward"))
    return edges.select("src", "dst").join(targets, "dst").join(sources, "src").select(
        F.col("source").alias("src"), F.col("target").alias("dst"), "outdeg", "onward"
    )


def _incoming(state: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, inc)``: the rank that links pass on to each of their targets."""
    shares = state.select(F.col("node").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share"))
    return links.select("src", "dst").join(shares, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("inc"))


def _observed_ranks(ranks: DataFrame, change: Column | None = None) -> tuple[DataFrame, dict]:
    """Checkpointed ranks with what was seen while writing them: the rank passed on and the largest ``change``."""
    watch = Observation("pagerank_step")
    measures = [F.sum(F.col("rank") * F.col("passed")).alias("passed")]
    if change is not None:
        measures.append(change.alias("change"))
    state = ranks.observe(watch, *measures).select("node", "outdeg", "passed", "rank").checkpoint(eager=True)
    return state, watch.get


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest id of its connected component (edges taken as undirected).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds; each step is one aggregate and one join.
    Edges are kept as ``(hi, lo)`` pairs with ``hi > lo``. At the fixed point every component is a star
    around its smallest node: each ``hi`` has one ``lo``, and no ``lo`` is a ``hi``. Raises
    ``RuntimeError`` if that is not reached in ``max_rounds``. Returns ``(id, component)``.
    """
    e = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).where(
        F.col("hi") != F.col("lo")
    ).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        if not _is_star_forest(e):
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    label = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    joined = nodes.select("id").join(label, "id", "left")
    return joined.select("id", F.coalesce("component", "id").alias("component"))


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every ``hi`` has exactly one ``lo`` and no ``lo`` is itself a ``hi``."""
    ends = e.select(F.col("hi").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        e.select(F.col("lo").alias("id"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    )
    per_node = ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return per_node.where(F.col("above") + F.col("below") > 1).where(F.col("above") > 0).isEmpty()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return sym.join(splittable(low), "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("hi"), F.col("m").alias("lo")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and all its smaller neighbours to the smallest of them."""
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(splittable(low), "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    center = low.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(center).distinct()


def bounded_hops(seeds: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reachable from the seed ids by at most ``max_hops`` directed edges, with the shortest
    distance; seeds are at 0. Breadth-first: each round joins only the newest frontier."""
    seen = seeds.select(F.col("id"), F.lit(0).alias("hops")).distinct()
    frontier = seen.select("id")
    for hop in range(1, max_hops + 1):
        reached = frontier.join(edges.select(F.col("src").alias("id"), "dst"), "id").select(
            F.col("dst").alias("id")
        ).distinct()
        new = reached.join(seen, "id", "left_anti").checkpoint(eager=True)
        seen = seen.unionByName(new.select("id", F.lit(hop).alias("hops")))
        frontier = new
    return seen
