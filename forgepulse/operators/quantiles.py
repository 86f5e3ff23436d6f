"""Exact nearest-rank percentiles without collecting a group's values.

Values are first counted per (group, value), a combinable aggregation, and
the per-group window then walks distinct values only. For whole-hour
durations the distinct values per group are bounded by the time span, not
by the number of rows, so a hot group never brings all its rows into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1_000_000


def nearest_rank(
    df: DataFrame, group: Sequence[str], value: str, percents: dict[str, float]
) -> DataFrame:
    """Per group: n (non-null values) and, for each named p, the smallest value v
    with at least p of the group's values at or below v.

    The test ``cum >= p * n`` runs in integer arithmetic (p scaled by 10^6),
    so no rounding moves a rank.
    """
    keys = list(group)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = counted.select(
        *keys, value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    picks = [
        F.min(F.when(F.col("_cum") * SCALE >= F.lit(round(p * SCALE)) * F.col("_n"), F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return walked.groupBy(*keys).agg(F.max("_n").cast("bigint").alias("n"), *picks)
