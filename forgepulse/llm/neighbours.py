"""Near-duplicate vectors by NN-descent on a neighbour graph.

The graph starts from vectors that share a random-projection hash. It is refined
by comparing the neighbours of every vector with each other, since a neighbour
of a neighbour is likely to be one too, until no near neighbour is added. A
vector whose whole list is near may have more near neighbours than the list
holds. All such vectors are searched again with longer lists, for neighbours
outside the component that links have joined so far, until every list ends below
the threshold. Components are then compared with themselves in blocks, so that
every link counts though no list holds it. Exhaustive search for a random sample
audits the recall, and the search is repeated with more hashes and longer lists
while it falls short.

Comparisons in the graph use a byte for every component. Links are verified in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forgepulse.llm.nearest import usable
from forgepulse.operators.graph import connected_components
from forgepulse.session import materialize

#: Larger groups are cut into parts of about this many members, and every two parts are compared.
PART = 512
#: What rounding to bytes can hide of a cosine.
MARGIN = 0.02


def _sketch(unit: np.ndarray) -> np.ndarray:
    return np.round(unit * 127).astype(np.int8)


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """A matrix from binary values; shorter ones are filled with zeros, which change no product."""
    values = column.to_pylist()
    width = max(map(len, values), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), kind).reshape(len(values), -1)


def _nodes(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """id, pool, copies, unit (doubles), sketch (bytes) and hashes of all distinct vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, sketches, hashes = [], [], []
            for vector in batch.column("vector"):
                values = np.asarray(vector.values, np.float64)
                values = values / np.abs(values).max()  # so that squares neither vanish nor overflow
                unit = values / np.sqrt(values @ values)
                planes = np.random.default_rng([seed, len(unit)]).standard_normal((tables * bits, len(unit)))
                sides = (planes @ unit > 0).reshape(tables, bits) @ (1 << np.arange(bits))
                units.append(unit.tobytes())
                sketches.append(_sketch(unit).tobytes())
                hashes.append(sides)
            columns = [pa.array(units, pa.binary()), pa.array(sketches, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "pool", "copies")), *columns], NODE_COLUMNS)

    schema = "id long, pool long, copies long, unit binary, sketch binary, hashes array<long>"
    return vectors.select("id", "pool", "copies", "vector").mapInArrow(run, schema)


NODE_COLUMNS = ["id", "pool", "copies", "unit", "sketch", "hashes"]


def _compared(keys: np.ndarray, ids: np.ndarray, components: np.ndarray, data: np.ndarray, k: int) -> pa.RecordBatch:
    """The k most similar members of its group in other components for every row; rows are sorted by group."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(starts, append=len(keys))
    found: tuple[list, list, list] = ([], [], [])
    for width in 1 << np.arange(2, max(2, int(sizes.max() - 1).bit_length()) + 1):
        chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 4 else 1)))
        for part in np.array_split(chosen, -(-len(chosen) * width * width // 2_000_000) or 1):
            spots = starts[part, None] + np.arange(width)
            real = np.arange(width) < sizes[part, None]
            spots = np.where(real, spots, 0)
            members = data[spots].astype(np.float32) / 127
            cosines = members @ members.transpose(0, 2, 1)
            names, joined = ids[spots], components[spots]
            cosines[~(real[:, :, None] & real[:, None, :]) | (joined[:, :, None] == joined[:, None, :])] = -2
            best = np.argpartition(-cosines, min(k, width - 1), axis=2)[:, :, :k]
            near = np.take_along_axis(cosines, best, axis=2)
            ahead = np.broadcast_to(names[:, :, None], near.shape)
            other = np.take_along_axis(np.broadcast_to(names[:, None, :], cosines.shape), best, axis=2)
            good = near > -2
            for column, values in zip(found, (ahead, other, near)):
                column.append(values[good])
    kinds = (np.int64, np.int64, np.float32)
    columns = [pa.array(np.concatenate([np.zeros(0, t), *c]).astype(t)) for c, t in zip(found, kinds)]
    return pa.RecordBatch.from_arrays(columns, ["id", "other", "cosine"])


def _in_parts(members: DataFrame) -> DataFrame:
    """Members (key, id) with a key for every two parts of a group that is larger than PART."""
    large = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")).filter("parts > 1")
    cut = members.join(large, "key", "left").withColumn("part", F.pmod(F.xxhash64("id", F.lit(PART)), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: p != F.col("part"))
    cut = cut.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0).cast("long")))))
    pair = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return cut.select(F.when(F.col("parts").isNull(), F.col("key")).otherwise(pair).alias("key"), "id")


def _compare_groups(groups: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """id, other, cosine: the best k of every group (key, id) for each of its members; ``vectors`` has id, component and sketch."""
    members = _in_parts(groups).join(vectors, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            rows = [*(batch.column(c).to_numpy() for c in ("key", "id", "component")), _rows(batch.column("sketch"), np.int8)]
            if kept is not None:
                rows = [np.concatenate(both) for both in zip(kept, rows)]
            whole = int(np.searchsorted(rows[0], rows[0][-1]))
            if whole:
                yield _compared(*(c[:whole] for c in rows), k)
            kept = [c[whole:] for c in rows]
        if kept is not None and len(kept[0]):
            yield _compared(*kept, k)

    dealt = members.select("key", "id", "component", "sketch").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(run, "id long, other long, cosine float")


def _best_lists(edges: DataFrame, k: int) -> DataFrame:
    """id and near: its k best (cosine, other), best first."""
    ranked = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    return edges.groupBy("id").agg(F.slice(ranked, 1, k).alias("near"))


def neighbour_lists(nodes: DataFrame, k: int, threshold: float) -> DataFrame:
    """The refined neighbour graph: id and near, up to k (cosine, other) of other components."""
    sketches = nodes.select("id", "component", "sketch")
    hashed = nodes.select("id", "pool", F.posexplode("hashes").alias("table", "hash"))
    start = _compare_groups(hashed.select(F.xxhash64("pool", "table", "hash").alias("key"), "id"), sketches, k)
    lists = materialize(_best_lists(start, k), "descent-lists")

    def near_links(of: DataFrame) -> int:
        near = F.size(F.filter("near", lambda n: n["cosine"] >= threshold))
        return of.agg(F.coalesce(F.sum(near), F.lit(0))).first()[0]

    links, before = near_links(lists), -1
    while links > before:
        edges = lists.select("id", F.explode("near").alias("n")).select("id", F.col("n.other").alias("other"), F.col("n.cosine").alias("cosine"))
        around = edges.select(F.col("other").alias("key"), "id").unionByName(edges.select(F.col("id").alias("key"), F.col("other").alias("id")))
        around = around.unionByName(lists.select(F.col("id").alias("key"), "id")).distinct()
        found = _compare_groups(around, sketches, k)
        lists = materialize(_best_lists(edges.unionByName(found), k), "descent-lists")
        before, links = links, near_links(lists)
    return lists


def _verified(edges: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Edges (id, other) whose cosine reaches the threshold in double precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosines = [np.frombuffer(a.as_py()) @ np.frombuffer(b.as_py()) for a, b in zip(batch.column("unit"), batch.column("other_unit"))]
                yield batch.select(["id", "other"]).filter(pa.array(np.array(cosines) >= threshold))

    units = nodes.select("id", "unit")
    both = edges.join(units, "id").join(units.select(F.col("id").alias("other"), F.col("unit").alias("other_unit")), "other")
    return both.select("id", "other", "unit", "other_unit").mapInArrow(run, "id long, other long")


def linked_components(nodes: DataFrame, k: int, threshold: float) -> DataFrame:
    """id, component and size of all vectors that link with another.

    Two near vectors that miss each other both have lists full of nearer ones.
    Those are searched again among themselves, without what links have joined.
    """
    searched, links = nodes.withColumn("component", F.col("id")), None
    while True:
        lists = neighbour_lists(searched, k, threshold)
        edges = lists.select("id", F.explode("near").alias("n")).filter(F.col("n.cosine") >= threshold - MARGIN)
        edges = edges.select(F.least("id", "n.other").alias("id"), F.greatest("id", "n.other").alias("other")).distinct()
        found = _verified(edges, nodes, threshold)
        links = materialize(found if links is None else links.unionByName(found), "descent-edges")
        components = materialize(connected_components(links, "id", "other"), "descent-components")
        full = lists.filter((F.size("near") == k) & (F.element_at("near", -1)["cosine"] >= threshold - MARGIN)).select("id")
        again = nodes.join(full, "id").join(components.select("id", "component"), "id", "left")
        searched = materialize(again.withColumn("component", F.coalesce("component", "id")), "descent-full")
        if searched.isEmpty():
            return components
        k *= 2


def _links_within(members: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """id and links: vectors of the same component that a vector links with, copies counted.

    ``members`` has component, size, id, copies and unit. Components are cut into
    blocks, and every two blocks of one are compared in a task of their own.
    """
    parts = F.ceil(F.col("size") / block)
    rows = members.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    copied = rows.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    # components are compared many at a time; a block of a large one has a task's group to itself
    bundle = F.when(parts > 1, F.xxhash64("component", "part", "other_part")).otherwise(F.pmod(F.xxhash64("component"), F.lit(1024)))
    left = copied.select(bundle.alias("bundle"), "component", "id", "copies", "unit")
    flipped = copied.select("component", "size", "id", "copies", "unit", F.col("other_part").alias("part"), F.col("part").alias("other_part"))
    # both sides of a cogroup need columns of their own
    right = flipped.select(bundle.alias("bundle"), *(F.col(c).alias(c) for c in ("component", "id", "copies", "unit")))

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        ids, links = [], []
        sides = []
        for table in (own, others):
            table = table.sort_by("component")
            keys = table["component"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
            sides.append((table, {keys[a]: (a, b) for a, b in zip(cuts[:-1], cuts[1:])}))
        (own, spans), (others, other_spans) = sides
        for component, (a, b) in spans.items():
            c, d = other_spans.get(component, (0, 0))
            mine, theirs = own.slice(a, b - a), others.slice(c, d - c)
            if not len(theirs):
                continue
            near = _rows(mine["unit"], np.float64) @ _rows(theirs["unit"], np.float64).T >= threshold
            near &= mine["id"].to_numpy()[:, None] != theirs["id"].to_numpy()
            ids.append(mine["id"].to_numpy())
            links.append(near @ theirs["copies"].to_numpy())
        return pa.table({"id": np.concatenate([np.zeros(0, np.int64), *ids]), "links": np.concatenate([np.zeros(0, np.int64), *links])})

    counted = left.groupBy("bundle").cogroup(right.groupBy("bundle")).applyInArrow(run, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _true_links(nodes: DataFrame, drawn: list[Row], threshold: float) -> DataFrame:
    """id and truth: links of the drawn vectors, each compared with all rows of its pool."""
    ids, pools = (np.array([r[c] for r in drawn], np.int64) for c in ("id", "pool"))
    pool_units = {p: np.stack([np.frombuffer(r["unit"]) for r in drawn if r["pool"] == p]) for p in set(pools.tolist())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(ids), np.int64)
        for batch in batches:
            own, copies, own_pools = (batch.column(c).to_numpy() for c in ("id", "copies", "pool"))
            for pool, units in pool_units.items():
                rows = np.flatnonzero(own_pools == pool)
                if len(rows):
                    near = units @ _rows(batch.column("unit").take(pa.array(rows)), np.float64).T >= threshold
                    near &= ids[pools == pool][:, None] != own[rows]
                    totals[pools == pool] += near @ copies[rows]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals)], ["id", "truth"])

    truth = nodes.select("id", "pool", "copies", "unit").mapInArrow(run, "id long, truth long")
    return truth.groupBy("id").agg(F.sum("truth").alias("truth"))


def audit_recall(nodes: DataFrame, found: DataFrame, threshold: float, enough: int = 128, sample: int = 1024, seed: int = 0) -> float:
    """Mean share of a vector's true links that ``found`` (id, links) has.

    Vectors are drawn at random, ``sample`` at a time, until ``enough`` of them
    have links but not hundreds of them, or none is left. Every vector with
    links counts the same. Those with more links than PART are averaged apart,
    and the lower mean is returned, so that a crowd can't hide what is missed
    elsewhere.
    """
    order, last = F.xxhash64("id", F.lit(seed)), None
    shares: tuple[list[float], list[float]] = ([], [])
    while len(shares[0]) < enough:
        left = nodes.select("id", "pool", "unit", order.alias("place"))
        if last is not None:
            left = left.filter((F.col("place") > last["place"]) | (F.col("place") == last["place"]) & (F.col("id") > last["id"]))
        drawn = left.orderBy("place", "id").limit(sample).collect()
        if not drawn:
            break
        last = drawn[-1]
        for row in _true_links(nodes, drawn, threshold).filter("truth > 0").join(found, "id", "left").collect():
            shares[row["truth"] > PART].append(min(1.0, (row["links"] or 0) / row["truth"]))
    return min((float(np.mean(s)) for s in shares if s), default=1.0)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, k: int = 8, tables: int = 12, least_recall: float = 0.98, seed: int = 11
) -> DataFrame:
    """Links and component of every vector.

    ``vectors`` has id, label and vector. Two vectors link if they have equal
    labels that aren't null, equal lengths, and a cosine of ``threshold`` or
    more. Output, one row per input row: id, n_links (other vectors it links
    with) and component_id, the least id reachable over links. Vectors that are
    null, all zero or not finite, and rows without label or id, link with
    nothing and are their own component. Equal vectors are compared once,
    however many there are.
    """
    rows = vectors.select("id", F.xxhash64("label", F.size("vector")).alias("pool"), F.col("vector").cast("array<double>").alias("vector"), "label")
    fits = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("fits", F.coalesce(fits, F.lit(False))).drop("label")
    fit = rows.filter("fits")
    classes = materialize(fit.groupBy("pool", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "descent-classes")
    count, recall = classes.count(), 0.0
    while recall < least_recall:
        bits = max(1, round(np.log2(max(count, 1) / 160)))
        nodes = materialize(_nodes(classes, bits, tables, seed), "descent-nodes")
        components = linked_components(nodes, k, threshold)
        members = components.join(nodes.select("id", "copies", "unit"), "id")
        links = materialize(_links_within(members, threshold), "descent-links")
        recall = audit_recall(nodes, links, threshold, seed=seed)
        tables, k, seed = 2 * tables, 2 * k, seed + 1
    near = components.select("id", "component").join(links, "id", "left")
    near = classes.join(near, "id", "left").select(
        "pool", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = fit.join(near, ["pool", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter("not fits").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)
