"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random directions, shifted, and put in the order
of a Hilbert curve through that space: vectors that lie together mostly come close in
the order. Each of several curves has directions and a shift of its own, so neighbours
that one curve tears apart are kept together by another. A query is compared
with a window of the vectors around it on every curve, and the best of all windows
are its answer.

How wide windows must be depends on the data, so it is measured: for a fixed
number of probes the true neighbours are found among all vectors, and windows
reach as far as these lie apart on the curve that brings them closest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.nearest import usable
from forgepulse.session import materialize

DIMENSIONS, BITS = 8, 6
#: Low bits of a key that spread vectors in one cell of the curve's space.
SPREAD = 15
SAMPLE, PROBES = 8192, 128
BLOCK_ROWS = 2048
FOUND = "query_id long, id long, score double"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every point, given as whole numbers below 2^bits in each dimension.

    Levels are read from the top bit down. Each one mirrors or swaps the lower
    bits of the axes, so the curve enters a quadrant where it left the last one.
    """
    axes = cells.T.astype(np.int64)
    first = axes[0]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swapped = np.where(high, 0, (first ^ axis) & lower)
            axis ^= swapped
            first ^= np.where(high, lower, swapped)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = axes[-1] >> 1
    for shift in (1, 2, 4, 8, 16, 32):
        turned ^= turned >> shift
    places = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes ^ turned:
            places = places << 1 | axis >> level & 1
    return places


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    ends = np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    lengths = np.diff(ends, prepend=0)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


class Curves:
    """Several curves through the space of a sample of vectors.

    Inner products order vectors as distances do once all have the same length,
    so each gets one more component that brings it to the greatest length; a
    query is stretched instead.
    """

    def __init__(self, sample: np.ndarray, longest: float, count: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.longest, width = longest, sample.shape[1] + 1
        self.turns = np.stack([np.linalg.qr(random.standard_normal((width, width)))[0][:, :DIMENSIONS] for _ in range(count)])
        self.shifts = random.random((count, 1, self.turns.shape[2]))
        seen = self._lifted(sample) @ self.turns
        self.low, high = seen.min(axis=1, keepdims=True), seen.max(axis=1, keepdims=True)
        self.spread = np.maximum(high - self.low, 1e-12)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def keys(self, ids: np.ndarray, vectors: np.ndarray, asking: bool = False) -> np.ndarray:
        """One row of keys for each curve."""
        if asking:
            vectors = vectors * (self.longest / np.sqrt((vectors**2).sum(axis=1, keepdims=True)))
        # the sample takes half of each axis, so that a shift can move it by the other half
        places = (self._lifted(vectors) @ self.turns - self.low) / self.spread / 2 + self.shifts / 2
        cells = np.clip(places * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPREAD)).astype(np.int64)
        return np.stack([hilbert(c, BITS) << SPREAD | mixed for c in cells])


def best_of(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest inner products with a query, ties to the smaller id.

    ``rough`` are products whose last bits depend on the size of the table; those
    that may be among the best are worked out again, each by itself.
    """
    if len(ids) > k:
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * max(1.0, np.abs(rough).max()))
        ids, vectors = ids[near], vectors[near]
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _answers(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    ids = [np.full(len(i), q, np.int64) for q, i, _ in found]
    columns = [np.concatenate([[], *c]) for c in (ids, [i for _, i, _ in found], [s for _, _, s in found])]
    return pa.table({"query_id": columns[0].astype(np.int64), "id": columns[1].astype(np.int64), "score": columns[2]})


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The k best answers of every query from all places where it was compared."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    unique = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def all_compared(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k nearest of all vectors for a few queries that every task holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, table = batch.column("id").to_numpy(), padded(batch.column("vector"), queries.shape[1])
            rough = queries @ table.T
            found = [(q, *best_of(ids, table, query, r, k)) for q, query, r in zip(query_ids.tolist(), queries, rough)]
            yield from _answers(found).to_batches()

    return _merged(vectors.select("id", "vector").mapInArrow(run, FOUND), k)


def _sampled(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``SAMPLE`` ids and vectors, chosen by the hash of the id."""
    drawn = vectors.orderBy(F.xxhash64("id", F.lit(7))).select("id", "vector").limit(SAMPLE).toArrow()
    return drawn["id"].to_numpy(), padded(drawn["vector"].combine_chunks(), width)


def window_share(vectors: DataFrame, curves: Curves, sample_ids: np.ndarray, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of all vectors that a window must reach to each side to hold ``recall`` of the true neighbours."""
    probe_ids, probes = sample_ids[:PROBES], sample[:PROBES]
    near = all_compared(vectors, probe_ids, probes, k + 1).filter("id != query_id").join(vectors, "id").select("query_id", "id", "vector").toArrow()
    if not len(near):
        return 0.0
    order = np.sort(curves.keys(sample_ids, sample), axis=1)
    row_of = {q: i for i, q in enumerate(probe_ids.tolist())}
    asked = curves.keys(probe_ids, probes, asking=True)[:, [row_of[q] for q in near["query_id"].to_pylist()]]
    given = curves.keys(near["id"].to_numpy(), padded(near["vector"].combine_chunks(), sample.shape[1]))
    apart = [np.abs(np.searchsorted(o, a) - np.searchsorted(o, g)) for o, a, g in zip(order, asked, given)]
    return float(np.quantile(np.min(apart, axis=0), recall)) / len(sample)


def nearest_along_curves(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 16, recall: float = 0.95) -> DataFrame:
    """About the k vectors with the highest inner products for every query.

    ``vectors`` has id and vector, ``queries`` the ids of some of them; a query is
    no candidate of its own. Output: query_id, rank (from 1), id and score, the
    inner product in double precision; ties go to the smaller id, and a query with
    fewer than k candidates returns them all. ``recall`` is the share of true
    neighbours that windows are made for. Vectors that aren't ``usable`` or are zero,
    and rows without an id, take no part; shorter vectors count as ending in
    zeros. Of equal vectors only the k + 1 smallest ids can be an answer, so the
    others are asked for but not kept as candidates. An empty table gives no rows.
    """
    fit = vectors.select("id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    fit = fit.filter(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    copies = Window.partitionBy("vector").orderBy("id")
    kept = materialize(fit.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"), "curve-vectors")
    asked = materialize(fit.join(queries.select("id").distinct(), "id", "left_semi"), "curve-queries")
    distinct = materialize(asked.groupBy("vector").agg(F.min("id").alias("id")), "curve-asked")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows, width, longest = kept.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    sample_ids, sample = _sampled(kept, width)
    made = Curves(sample, longest, curves)
    share = window_share(kept, made, sample_ids, sample, k, recall)
    blocks = max(1, -(-rows // BLOCK_ROWS))
    reach = min(blocks - 1, int(np.ceil(share * blocks)))
    ends = np.quantile(np.sort(made.keys(sample_ids, sample), axis=1), np.arange(1, blocks) / blocks, axis=1, method="lower").T

    def placed(asking: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = made.keys(batch.column("id").to_numpy(), padded(batch.column("vector"), width), asking)
                at = np.stack([np.searchsorted(e, own, "right") for e, own in zip(ends, keys)], axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.int32()))], ["id", "vector", "blocks"])

        return run

    def laid(rows: DataFrame, asking: bool) -> DataFrame:
        found = rows.select("id", "vector").mapInArrow(placed(asking), "id long, vector array<double>, blocks array<int>")
        found = found.select("id", "vector", F.lit(asking).alias("asking"), F.posexplode("blocks").alias("curve", "block"))
        if asking:
            window = F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(blocks - 1)))
            found = found.withColumn("block", F.explode(window))
        return found

    def compare(group: pa.Table) -> pa.Table:
        mask = group["asking"].to_numpy()
        ids, table = group["id"].to_numpy(), padded(group["vector"].combine_chunks(), width)
        given, known, found = ids[~mask], table[~mask], []
        for start in range(0, mask.sum() if len(given) else 0, 512):
            own = table[mask][start : start + 512]
            found += [(q, *best_of(given, known, query, r, k + 1)) for q, query, r in zip(ids[mask][start : start + 512].tolist(), own, own @ known.T)]
        return _answers(found)

    windows = laid(kept, False).unionByName(laid(distinct, True)).groupBy("curve", "block").applyInArrow(compare, FOUND)
    found = materialize(_merged(windows, k + 1), "curve-found").withColumnRenamed("query_id", "like")
    classes = asked.select(F.col("id").alias("query_id"), "vector").join(distinct.withColumnRenamed("id", "like"), "vector").select("query_id", "like")
    best = Window.partitionBy("query_id").orderBy("rank")
    own = classes.join(found, "like").filter(F.col("query_id") != F.col("id")).withColumn("rank", F.row_number().over(best))
    return own.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
