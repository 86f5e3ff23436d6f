"""Coverage concentration ("bus factor") per group.

Given per-member counts n inside each group, find the fewest members whose
largest counts together reach a share of the group total. Members are first
folded into a counts-of-counts table (how many members have exactly n), so
the per-group window runs over distinct n values only. A group with total T
has at most sqrt(2T) distinct values, so no group ever brings all of its
members into one task, however many members it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def members_needed(
    counts: DataFrame,
    group: str | Sequence[str],
    n: str,
    thresholds: Sequence[float],
) -> DataFrame:
    """Per group and threshold: total, member count and the fewest members needed.

    ``counts`` has one row per (group, member) with count ``n``; a group is
    named by one column or by several. The test is
    inclusive and equals ``running / total >= threshold`` evaluated with a
    running sum over members sorted by n descending, so tied members never
    change the answer. Groups whose total is 0 give no row.

    Output columns: group, threshold, total, members, needed.
    """
    groups = [group] if isinstance(group, str) else list(group)
    levels = counts.groupBy(*groups, n).agg(F.count(F.lit(1)).alias("_members"))
    desc = Window.partitionBy(*groups).orderBy(F.col(n).desc())
    upto = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    lv = levels.select(
        *groups,
        n,
        "_members",
        F.sum(F.col(n) * F.col("_members")).over(upto).alias("_cum"),
        F.sum("_members").over(upto).alias("_cum_members"),
        F.sum(F.col(n) * F.col("_members")).over(whole).alias("total"),
        F.sum("_members").over(whole).alias("members"),
    ).filter(F.col("total") > 0)

    thr = F.array(*[F.lit(float(t)) for t in thresholds])
    lv = lv.select("*", F.explode(thr).alias("threshold"))
    share = F.try_divide(F.col("_cum").cast("double"), F.col("total"))
    # First level (largest n first) whose cumulative total reaches the share.
    reached = lv.filter(share >= F.col("threshold"))
    first = Window.partitionBy(*groups, "threshold").orderBy(F.col(n).desc())
    hit = reached.withColumn("_r", F.row_number().over(first)).filter("_r = 1")

    before = F.col("_cum") - F.col(n) * F.col("_members")
    before_members = F.col("_cum_members") - F.col("_members")
    # Members needed inside the level: the least j with
    # (before + j * n) / total >= threshold, checked in the same double
    # arithmetic as the running-share test to avoid off-by-one rounding.
    guess = F.greatest(
        F.lit(1).cast("bigint"),
        F.ceil(F.try_divide(F.col("threshold") * F.col("total") - before, F.col(n))).cast("bigint") - 1,
    )

    def ok(j):
        return F.try_divide((before + j * F.col(n)).cast("double"), F.col("total")) >= F.col("threshold")

    inside = (
        F.when(ok(guess), guess)
        .when(ok(guess + 1), guess + 1)
        .otherwise(guess + 2)
    )
    return hit.select(
        *groups,
        "threshold",
        F.col("total").cast("bigint").alias("total"),
        F.col("members").cast("bigint").alias("members"),
        (before_members + F.least(inside, F.col("_members"))).cast("bigint").alias("needed"),
    )
