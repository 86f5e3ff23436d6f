"""Snapshot-log operators: pick the latest state of each record.

Raw tables hold one row per record per load run. The latest snapshot is the
row with the greatest ``loaded_at``; rows of one run share a ``loaded_at``,
so ties go to the greatest ``batch_id`` and then the greatest ``data`` text
(byte order of UTF-8, which is code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_ORDER = ("loaded_at", "batch_id", "data")


def latest_snapshot(raw: DataFrame, *key: str) -> DataFrame:
    """One row per key (``record_id`` if none is named): the snapshot greatest by (loaded_at, batch_id, data).

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so only one candidate per key and map task is exchanged.
    """
    order = [F.col(c).desc() for c in SNAPSHOT_ORDER]
    w = Window.partitionBy(*(key or ("record_id",))).orderBy(*order)
    return raw.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def snapshot_per_load(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per (key, loaded_at): the greatest (batch_id, data) among them."""
    w = Window.partitionBy(key, "loaded_at").orderBy(F.col("batch_id").desc(), F.col("data").desc())
    return raw.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def snapshot_key(prefix: str = "") -> F.Column:
    """The (loaded_at, batch_id, data) ordering key as one comparable struct."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SNAPSHOT_ORDER])
