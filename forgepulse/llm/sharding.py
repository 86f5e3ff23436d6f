"""Deal documents into shards of equal weight by vector bin packing.

A document weighs bytes, tokens and one row. Documents with equal texts form a
group that stays on one shard. Groups are placed from the heaviest down, each
on the shard where the dot product of its weights with the shard's residual
capacity is highest, so bytes, tokens and rows fill up together.

The number of placed items does not follow the data: small groups are bundled
by hash into a fixed number of bundles per shard, and only groups heavier than
a bundle are placed by themselves. A group heavier than a whole shard cannot
stay together and is split into bundle-sized pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.mixing import word_count
from forgepulse.session import materialize

#: Bytes counted for every row besides its text.
ROW_BYTES = 8
WEIGHTS = ("bytes", "tokens", "rows")


def place(items: np.ndarray, units: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every item. ``items`` are weight vectors; items of one unit go together."""
    order, of_unit = np.unique(units, return_inverse=True)
    weights = np.zeros((len(order), items.shape[1]))
    np.add.at(weights, of_unit, items)
    weights /= np.maximum(weights.sum(axis=0), 1) / shards
    residual, chosen = np.ones((shards, items.shape[1])), np.zeros(len(order), int)
    for unit in np.argsort(-weights.max(axis=1), kind="stable"):
        chosen[unit] = np.argmax(residual @ weights[unit])
        residual[chosen[unit]] -= weights[unit]
    return chosen[of_unit]


def shard_documents(docs: DataFrame, shards: int = 24, bundles_per_shard: int = 256) -> DataFrame:
    """Shard and slot of every document.

    ``docs`` needs doc_id and text. Output, one row per input row: doc_id, size
    (UTF-8 bytes of the text plus 8; a null text has none), text_crc32 (0 for
    null), shard (from 0) and slot (from 0 without gaps in each shard). Null and
    empty texts are equal. Repeated rows get slots of their own. An empty table
    gives no rows.

    About ``3 * shards * bundles_per_shard`` weight vectors reach the driver,
    however large the table is.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), word_count(text).alias("tokens"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )
    rows = materialize(rows, "shard-rows")
    sums = (F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    totals = rows.agg(*sums).first()
    shares = [F.col(w) * shards / max(totals[w] or 0, 1) for w in WEIGHTS]
    heavy = rows.groupBy("group").agg(*sums).withColumn("share", F.greatest(*shares))
    heavy = heavy.filter(F.col("share") * bundles_per_shard > 1).select("group", "share")
    heavy = materialize(heavy, "shard-heavy")  # at most three times shards * bundles_per_shard rows

    pieces = F.ceil(F.coalesce("share", F.lit(0.0)) * bundles_per_shard)
    alone = F.col("share").isNotNull()
    rows = rows.join(F.broadcast(heavy), "group", "left").select(
        "doc_id", "size", "tokens", "text_crc32", alone.alias("alone"), (F.coalesce("share", F.lit(0.0)) > 1).alias("split"),
        F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(shards * bundles_per_shard))).alias("bundle"),
        F.when(alone, F.pmod(F.xxhash64("doc_id"), pieces)).otherwise(F.lit(0)).alias("piece"),
    )
    key = ["alone", "bundle", "piece"]
    cells = sorted(rows.groupBy(*key, "split").agg(*sums).collect(), key=lambda c: (c["alone"], c["bundle"], c["piece"]))
    units = np.array([f"{c['alone']} {c['bundle']} {c['piece'] if c['split'] else ''}" for c in cells], dtype=str)
    items = np.array([[c[w] for w in WEIGHTS] for c in cells], float).reshape(-1, len(WEIGHTS))
    offsets, placed = [0] * shards, []
    for cell, shard in zip(cells, place(items, units, shards).tolist()):
        placed.append((*(cell[k] for k in key), shard, offsets[shard]))
        offsets[shard] += cell["rows"]
    schema = "alone boolean, bundle long, piece long, shard int, offset long"
    placed = docs.sparkSession.createDataFrame(placed, schema)
    inside = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("inside", inside).join(F.broadcast(placed), key).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).alias("slot")
    )
