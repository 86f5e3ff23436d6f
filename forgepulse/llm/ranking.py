"""Positions in a global order, found without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.session import materialize


def global_rank(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number all rows from 0 in the given order, as column ``name``.

    Rows are dealt out by key range and numbered inside each range; only the
    count of every range, one row per partition, is summed in order. Rows
    that tie in ``order`` may take each other's places.
    """
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt = materialize(dealt, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return dealt.join(counts, "_range").withColumn(name, inside + F.col("_before")).drop("_range", "_before")
