"""A Merkle manifest of a dataset, in stored subtrees with a van Emde Boas layout.

Every row is a leaf, every group of rows a tree, and the trees' roots are the
leaves of one more tree, whose root stands for the whole dataset. A node is the
SHA-256 of its children's digests, up to ``FAN`` of them.

Trees are cut into aligned subtrees of ``HEIGHT`` steps. The nodes of a subtree are
stored in a van Emde Boas layout: the upper half of its levels first, then each subtree below
them, laid out the same way, so a path from a leaf to the root touches few
blocks of memory of whatever size. The roots of one layer of subtrees are the leaves
of the next, so each layer is a small fraction of the one below it, and no task
ever holds more than one subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.ranking import global_rank
from forgepulse.session import materialize

FAN = 16
HEIGHT = 2
SPAN = FAN**HEIGHT
DIGITS = 64  # of a digest

BLOCKS = "tree long, size long, block long, root string, ids array<long>, seen array<string>, nodes binary"
STEPS = "array<struct<slot: int, run: string>>"
STEP_TYPE = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.string())]))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values that each carry their length, so that no two different rows give the same text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache(maxsize=None)
def addresses(levels: int) -> list[np.ndarray]:
    """Places of the nodes of every level, from the root down, of a full subtree in its layout."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    size = sum(map(len, lower))
    starts = sum(map(len, upper)) + size * np.arange(FAN ** (levels // 2))
    return [*upper, *((starts[:, None] + level).reshape(-1) for level in lower)]


def steps_above(leaves: int) -> int:
    """How many steps lead from so many leaves to one node."""
    steps = 0
    while FAN**steps < leaves:
        steps += 1
    return steps


def build_subtree(leaves: Sequence[str], steps: int) -> np.ndarray:
    """All digests of a subtree in its layout; places without a node are empty."""
    places = addresses(steps + 1)
    nodes = np.zeros(sum(map(len, places)), f"S{DIGITS}")
    level = np.array(leaves, f"S{DIGITS}")
    nodes[places[steps][: len(level)]] = level
    for depth in reversed(range(steps)):
        text = level.tobytes()
        level = np.array([sha256(text[i : i + FAN * DIGITS]).hexdigest() for i in range(0, len(text), FAN * DIGITS)], f"S{DIGITS}")
        nodes[places[depth][: len(level)]] = level
    return nodes


def path(nodes: np.ndarray, steps: int, leaf: int) -> list[tuple[int, bytes]]:
    """From a leaf up to the subtree's root: its place among its siblings, and the digests of them all."""
    places, found = addresses(steps + 1), []
    for depth in range(steps, 0, -1):
        slot = leaf % FAN
        found.append((slot, nodes[places[depth][leaf - slot : leaf - slot + FAN]].tobytes().rstrip(b"\0")))
        leaf //= FAN
    return found


def siblings(steps: list[tuple[int, bytes]]) -> bytes:
    """The digests that prove a leaf, from its own siblings up to the root's children."""
    return b"".join(run[: slot * DIGITS] + run[(slot + 1) * DIGITS :] for slot, run in steps)


def fold(leaf: bytes, steps: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for slot, run in steps:
        leaf = sha256(run[: slot * DIGITS] + leaf + run[(slot + 1) * DIGITS :]).hexdigest().encode()
    return leaf


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            leaves = row.pop("leaves")
            nodes = build_subtree([n["digest"] for n in leaves], min(HEIGHT, steps_above(row["size"])))
            rows.append(row | {"root": nodes[0].decode(), "ids": [n["id"] for n in leaves], "seen": [n["seen"] for n in leaves], "nodes": nodes.tobytes()})
        kinds = {"tree": pa.int64(), "size": pa.int64(), "block": pa.int64(), "root": pa.string(), "ids": pa.list_(pa.int64()), "seen": pa.list_(pa.string()), "nodes": pa.binary()}
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The stored subtrees of all trees, layer by layer.

    ``leaves`` has tree, size (leaves of that tree), position, digest, id and seen.
    """
    layers = []
    while not layers or not leaves.isEmpty():
        leaf = F.struct("position", "digest", "id", "seen")
        blocks = leaves.groupBy("tree", "size", F.floor(F.col("position") / SPAN).alias("block"))
        blocks = blocks.agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
        layers.append(materialize(blocks.mapInArrow(_build, BLOCKS), "manifest-layer"))
        leaves = layers[-1].filter(F.col("size") > SPAN).select(
            "tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("block").alias("position"), F.col("root").alias("digest"),
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("seen"),
        )
    return layers


def _roots(layers: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    roots = [layer.filter(F.col("size") <= SPAN).select("tree", "root") for layer in layers]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return roots[0]


def _steps(row: dict) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """Every leaf of a stored subtree with all steps from it to the manifest's root."""
    nodes = np.frombuffer(row["nodes"], f"S{DIGITS}")
    height, above = min(HEIGHT, steps_above(row["size"])), [(s["slot"], s["run"].encode()) for s in row["steps"]]
    for i in range(len(row["ids"])):
        yield i, path(nodes, height, i) + above


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps to the root for every leaf of upper subtrees."""
    for batch in batches:
        for row in batch.to_pylist():
            steps = [[{"slot": slot, "run": run.decode()} for slot, run in found] for _, found in _steps(row)]
            first = row["block"] * SPAN
            columns = [pa.array([row["tree"]] * len(steps), pa.int64()), pa.array(range(first, first + len(steps)), pa.int64()), pa.array(steps, STEP_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "steps"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and folded root of every row in the lowest subtrees."""
    for batch in batches:
        for row in batch.to_pylist():
            nodes = np.frombuffer(row["nodes"], f"S{DIGITS}")
            leaves = nodes[addresses(min(HEIGHT, steps_above(row["size"])) + 1)[-1]]
            found = [
                {"tree": row["tree"], "id": row["ids"][i], "leaf": leaves[i].decode(), "proof": sha256(siblings(steps)).hexdigest(), "folded": fold(row["seen"][i].encode(), steps).decode()}
                for i, steps in _steps(row)
            ]
            kinds = [("tree", pa.int64()), ("id", pa.int64()), ("leaf", pa.string()), ("proof", pa.string()), ("folded", pa.string())]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(kinds))


def _down(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest subtrees with the steps from their roots to the manifest's root.

    ``tops`` has these steps for the root of every tree.
    """
    above = None
    for layer in reversed(layers):
        placed = layer.filter(F.col("size") <= SPAN).join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(layer.filter(F.col("size") > SPAN).join(above, ["tree", "block"]))
        if layer is not layers[0]:
            above = materialize(placed.mapInArrow(_climb, f"tree long, block long, steps {STEPS}"), "manifest-steps")
    return placed


def _placed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their tree, its size and their position in it, and the groups with their trees.

    Rows are dealt out by ranges of group and id; only one row for each group and range is summed.
    """
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("seen")]
    dealt = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("at", 33)
    runs = dealt.groupBy(F.col("group").alias("_group"), part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("own"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("own").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.withColumns({"before": before, "size": F.sum("own").over(whole)})
    trees = materialize(global_rank(dealt.select("group").distinct(), F.col("group").asc_nulls_first(), name="tree"), "manifest-trees")
    runs = materialize(runs.join(trees, F.col("_group").eqNullSafe(F.col("group"))).drop("group"), "manifest-runs")
    placed = dealt.join(runs, F.col("group").eqNullSafe(F.col("_group")) & (part == F.col("part")))
    position = F.col("at") - F.col("first") + F.col("before")
    return placed.select("tree", "size", position.alias("position"), "digest", "id", "seen"), trees


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of all rows, and check each of them against it.

    ``rows`` has group (string), id (long), digest (the row's leaf) and seen (the
    digest that the row has when it is checked). Groups stand in order of their bytes,
    null first; in a group, rows ascend by id, null first, and rows that share an id by digest.
    Output, one row per input row: id, leaf, subroot (its group's), root,
    proof (SHA-256 of all siblings up to the root), folded (the root that follows
    from ``seen``) and verified (whether that is the root). An empty table gives no rows.
    """
    leaves, trees = _placed(rows)
    layers = _layers(leaves)
    subroots = materialize(_roots(layers), "manifest-roots")
    groups = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), F.col("tree").alias("position"), F.col("root").alias("digest"),
        F.col("tree").alias("id"), F.lit(None).cast("string").alias("seen"),
    )
    upper = _layers(groups)
    root = (_roots(upper).first() or {"root": ""})["root"]
    summit = rows.sparkSession.createDataFrame([(0, [])], f"tree long, steps {STEPS}")
    tops = _down(upper, summit).mapInArrow(_climb, f"tree long, block long, steps {STEPS}").select(F.col("block").alias("tree"), "steps")
    found = _down(layers, materialize(tops, "manifest-steps")).mapInArrow(_prove, "tree long, id long, leaf string, proof string, folded string")
    return found.join(subroots.withColumnRenamed("root", "subroot"), "tree").select(
        "id", "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded", (F.col("folded") == root).alias("verified")
    )
