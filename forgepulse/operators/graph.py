"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Each round is a join of the edge list with the current vertex values and an
aggregation per vertex, so both sides stay partitioned by vertex id. Lineage
is cut every round by writing the vertex values to the session's shared
folder, and only one convergence number per check reaches the
driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected components: every vertex labelled with the least vertex id of its component.

    Output: id, component (least id, by the ids' own order), size. Self-links
    add a vertex; edges with a null end are left out.

    Rounds alternate two rewrites of the edge list: every vertex links its
    greater neighbours, then its lesser ones, to the least vertex it knows.
    Distances shrink by a factor each round, the list never grows beyond the
    given edges, and the loop ends only when a round changes nothing: each
    component is then a star around its least vertex. Minima are aggregated
    before the joins, so a vertex with very many links costs no task more
    than a share of them.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna().distinct()
    given = materialize(given, "graph-edges")
    links = given.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = materialize(links, "graph-links")
    state = _edge_digest(links)
    while True:
        both = materialize(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))), "graph-both")
        least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "graph-least")
        links = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = materialize(links, "graph-links")
        least = materialize(links.groupBy("u").agg(F.min("v").alias("m")), "graph-least")
        lesser = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(lesser.unionByName(least.withColumnRenamed("m", "v")).distinct(), "graph-links")
        before, state = state, _edge_digest(links)
        if state == before:
            break
    vertices = given.select(F.col("u").alias("id")).unionByName(given.select(F.col("v").alias("id"))).distinct()
    labels = vertices.join(links.withColumnRenamed("u", "id"), "id", "left").select("id", F.coalesce("v", "id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def _edge_digest(links: DataFrame) -> tuple:
    """Count and order-free hashes of an edge list, to see whether a round changed it."""
    mixed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-11,
    max_rounds: int = 500,
) -> DataFrame:
    """Weighted PageRank by power iteration; output: id, rank (summing to 1).

    A vertex passes ``damping`` of its rank along its out-edges in
    proportion to weight; a vertex without out-edges spreads that share
    evenly over all N vertices; every vertex also receives (1 - damping)/N.
    Each round is one join and aggregation, written to the shared folder; two numbers reach
    the driver per round: the rank held by dangling vertices (spread in the
    next round) and the L1 change, which stops the loop below ``tol``.
    """
    spark = edges.sparkSession
    w = edges.groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = w.groupBy("s").agg(F.sum("w").alias("out_w"))
    flow = materialize(w.join(out_w, "s").select("s", "d", (F.col("w") / F.col("out_w")).alias("p")), "graph-flow")
    nodes = w.select(F.col("s").alias("id")).unionByName(w.select(F.col("d").alias("id"))).distinct()
    nodes = materialize(
        nodes.join(out_w.withColumnRenamed("s", "id"), "id", "left").select("id", F.col("out_w").isNull().alias("dangling")),
        "graph-nodes",
    )
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if("dangling").alias("nd")).first()
    n = stats["n"]
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    rank = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    spread = stats["nd"] / n
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        got = flow.join(rank.withColumnRenamed("id", "s"), "s").groupBy(F.col("d").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        new = F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(spread / n))
        nxt = materialize(
            nodes.join(got, "id", "left")
            .join(rank.withColumnRenamed("rank", "old"), "id")
            .select("id", "dangling", "old", new.alias("rank")),
            "graph-rank",
        )
        agg = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("spread"),
        ).first()
        rank, spread = nxt.select("id", "rank"), agg["spread"]
        if agg["delta"] < tol:
            return rank
    raise RuntimeError(f"ranks still change by {agg['delta']} after {max_rounds} rounds")


def dag_levels(nodes: DataFrame, edges: DataFrame, trace=None) -> DataFrame:
    """Level of every vertex: 1 without parents, else 1 + the greatest parent
    level; null for vertices on a cycle or descending from one.

    ``nodes`` has ``id``; ``edges`` has ``child`` and ``parent``, both among
    the nodes. Vertices are numbered first, so that rounds move short rows
    however long the ids are, and a vertex leaves the rounds once its level
    has been passed on. Every round
    (1) settles edges whose parent has a level, (2) rewires each edge whose
    parent has exactly one open edge left to that parent's parent, adding
    the offsets (pointer jumping: one edge in, one edge out, so the edge
    list never grows), and (3) merges parallel edges keeping the longest.
    Single-parent chains shrink by half per round and a merge whose sides
    lead back to one ancestor becomes single-parent, so commit histories
    settle in a number of rounds that grows with the logarithm of their
    depth. A self-loop, or a round without progress, marks what remains as
    cyclic.
    """
    numbered = materialize(nodes.select("id", F.monotonically_increasing_id().alias("v")), "levels-nodes")
    e = edges.select("child", "parent").distinct()
    e = e.join(numbered.select(F.col("id").alias("child"), F.col("v").alias("c")), "child")
    e = e.join(numbered.select(F.col("id").alias("parent"), F.col("v").alias("p")), "parent")
    edge = materialize(e.select("c", "p", F.lit(1).cast("bigint").alias("w")), "levels-edges")
    parents = edge.select(F.col("c").alias("v")).distinct().withColumn("_has", F.lit(True))
    state = materialize(
        numbered.select("v").join(parents, "v", "left").select(
            "v",
            F.when(F.col("_has").isNull(), F.lit(1).cast("bigint")).alias("known"),
            F.lit(False).alias("poison"),
            F.col("_has").isNull().alias("done"),
        ),
        "levels-state",
    )
    last, passed_on = None, []
    done = state.filter("done").count()
    for r in count():
        passed_on.append(state.filter("done"))
        settled = state.filter("done").select(F.col("v").alias("p"), F.col("known").alias("pk"), F.col("poison").alias("pp"))
        settled_gain = edge.join(settled, "p").select(
            F.col("c").alias("v"), (F.col("pk") + F.col("w")).alias("g"), F.col("pp").alias("gp")
        )
        open_e = edge.join(settled.select("p"), "p", "left_anti")
        loops = open_e.filter(F.col("c") == F.col("p")).select(F.col("c").alias("v")).distinct()
        single = (
            open_e.groupBy(F.col("c").alias("p")).agg(F.count(F.lit(1)).alias("k"), F.first("p").alias("q"), F.first("w").alias("w2"))
            .filter("k = 1").drop("k")
        )
        # level of the parent so far, from its already settled edges
        partial = state.join(settled_gain.groupBy("v").agg(F.max("g").alias("g"), F.max("gp").alias("gp")), "v", "left").select(
            F.col("v").alias("p"), F.greatest("known", "g").alias("pk"),
            (F.col("poison") | F.coalesce("gp", F.lit(False))).alias("pp"),
        )
        jumped = open_e.join(single, "p").join(partial, "p").filter(F.col("c") != F.col("p"))
        jump_gain = jumped.filter(F.col("pk").isNotNull() | F.col("pp")).select(
            F.col("c").alias("v"), (F.col("pk") + F.col("w")).alias("g"), F.col("pp").alias("gp")
        )
        rewired = jumped.select("c", F.col("q").alias("p"), (F.col("w") + F.col("w2")).alias("w"))
        kept = open_e.join(single.select("p"), "p", "left_anti")
        new_edge = materialize(
            rewired.unionByName(kept).join(loops.withColumnRenamed("v", "c"), "c", "left_anti")
            .groupBy("c", "p").agg(F.max("w").alias("w")),
            "levels-edges",
        )
        gains = settled_gain.unionByName(jump_gain).groupBy("v").agg(F.max("g").alias("g"), F.max("gp").alias("gp"))
        still_open = new_edge.select(F.col("c").alias("v")).distinct().withColumn("_open", F.lit(True))
        state = materialize(
            state.filter("not done").join(gains, "v", "left")
            .join(loops.withColumn("_loop", F.lit(True)), "v", "left")
            .join(still_open, "v", "left")
            .select(
                "v",
                F.greatest("known", "g").alias("known"),
                (F.col("poison") | F.coalesce("gp", F.lit(False)) | F.coalesce("_loop", F.lit(False))).alias("poison"),
                F.col("_open").isNull().alias("done"),
            ),
            "levels-state",
        )
        stats = new_edge.agg(F.count(F.lit(1)), F.coalesce(F.sum("w"), F.lit(0))).first()
        done += state.filter("done").count()
        now = (stats[0], stats[1], done)
        if trace is not None:
            trace(r, *now)
        if stats[0] == 0 or now == last:
            break
        edge, last = new_edge, now
    levels = reduce(DataFrame.unionByName, passed_on, state)
    return numbered.join(levels, "v").select("id", F.when(F.col("done") & ~F.col("poison"), F.col("known")).alias("level"))
