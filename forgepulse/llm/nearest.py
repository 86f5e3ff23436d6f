"""Exact top-k search by inner product, with a table of distances to pivots.

The distance of every vector to a set of pivots is worked out once. By the
triangle inequality, a query and a vector are at least as far apart as their
distances to any pivot differ, which bounds their inner product from above.
Each query goes through the candidates from the highest bound down and stops
once no bound can reach its results any more, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.session import materialize

#: Candidates that a query evaluates at first; then it doubles their number each time it looks at the next bound.
STEP = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    joined = column.combine_chunks()
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(joined), -1)


def with_pivot_distances(vectors: DataFrame, pivots: int = 32) -> DataFrame:
    """Add ``pivots``, the distances of ``vector`` to so many rows of the table. Vectors of another
    length than the pivots' are measured as if the missing components were 0."""
    chosen = vectors.select("vector").orderBy(F.xxhash64("id")).limit(pivots).collect()
    width = max((len(r["vector"]) for r in chosen), default=0)
    points = np.array([np.pad(r["vector"], (0, width - len(r["vector"]))) for r in chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.zeros((len(batch), max(width, 1)))
            for i, vector in enumerate(batch.column("vector")):
                values = np.asarray(vector.values)
                own[i, : len(values)] = values[:width]
            square = (own**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * own[:, :width] @ points.T
            far = pa.array(list(np.sqrt(np.maximum(square, 0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, far], ["id", "vector", "pivots"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, pivots array<double>") if len(points) else (
        vectors.select("id", "vector", F.array(F.lit(0.0)).alias("pivots"))
    )


def search_block(ids: np.ndarray, table: np.ndarray, far: np.ndarray, query_id: int, query: np.ndarray, query_far: np.ndarray, k: int):
    """The k best candidates of one block for one query: ids and inner products, ties to the smaller id.

    Returns them with the number of candidates that were evaluated.
    """
    apart = np.abs(far - query_far).max(axis=1)
    # A hair above the bound, which rounding could otherwise put below a true product.
    bound = (np.einsum("ij,ij->i", table, table) + query @ query - apart**2) / 2 * (1 + 1e-9) + 1e-3
    order = np.argsort(-bound, kind="stable")
    order = order[ids[order] != query_id]
    best_ids, best, done = np.zeros(0, np.int64), np.zeros(0), 0
    while done < len(order) and (len(best) < k or bound[order[done]] >= best[-1]):
        part = order[done : done + max(STEP, done)]
        best_ids, best = np.concatenate([best_ids, ids[part]]), np.concatenate([best, table[part] @ query])
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best, done = best_ids[first], best[first], done + len(part)
    return best_ids, best, done


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The k vectors with the highest inner products for every query.

    Both tables have id and vector (array of doubles); ``queries`` are some of the
    rows of ``vectors``, and a query is no candidate of its own. Output: query_id,
    rank (from 1), id and score; ties go to the smaller id, and a query with fewer
    than k candidates returns them all. Only vectors of equal length are
    compared. Rows that aren't ``usable`` or have no id take no part. Results are
    exact as long as products of whole numbers stay below 2^53.

    Candidates and queries are dealt into blocks of about ``block_rows`` rows, and
    every query block meets every candidate block in a task of its own.
    """
    fit = vectors.filter(usable(F.col("vector")) & F.col("id").isNotNull())
    fit = materialize(with_pivot_distances(fit), "nearest-vectors")
    asked = fit.join(queries.select("id").distinct(), "id", "left_semi")
    blocks = max(1, -(-fit.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // block_rows))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        numbered = rows.withColumn(own, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(count)))
        copied = numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
        copied = copied.withColumn("length", F.size("vector"))
        return copied.select(*(F.col(c).alias(c) for c in copied.columns))  # both sides of a cogroup need columns of their own

    key = ["block", "query_block", "length"]
    left = dealt(fit, "block", blocks, "query_block", query_blocks).groupBy(*key)
    right = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*key)

    def run(table: pa.Table, asked: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(table) and len(asked):
            ids, data, far = table["id"].to_numpy(), _matrix(table["vector"]), _matrix(table["pivots"])
            for query_id, query, query_far in zip(asked["id"].to_numpy(), _matrix(asked["vector"]), _matrix(asked["pivots"])):
                best_ids, best, _ = search_block(ids, data, far, query_id, query, query_far, k)
                for column, values in zip(found, (np.full(len(best), query_id), best_ids, best)):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in found]
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: c.astype(t) for n, c, t in zip(("query_id", "id", "score"), columns, kinds)})

    found = left.cogroup(right).applyInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
