"""Reports on how long things last and how far published figures move.

``issue_closure_survival`` counts issues that are still open, which mean
resolution times leave out. ``kpi_restatements_monthly`` sets the first figures
of a month beside today's, since late snapshots rewrite past months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import period_start, utc_instant, whole_days
from forgepulse.operators.snapshots import snapshot_per_load
from forgepulse.params import Params
from forgepulse.plans import facts, kpis, staging


def issue_closure_survival(fact_issues: DataFrame, p: Params) -> DataFrame:
    """Kaplan-Meier estimate of the share of issues still open, by year of creation and age in days.

    One row for each age at which an issue of the year closed. Issues open at
    ``as_of`` are at risk up to their age then. Issues are counted per year and
    age before any window, so a window holds one row per day of age.
    """
    end = utc_instant(p.as_of)
    known = fact_issues.filter((F.col("created_at") < end) & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))))
    is_closed = F.coalesce(F.col("closed_at") < end, F.lit(False))
    ages = known.select(
        F.year("created_at").alias("cohort_year"),
        whole_days(F.col("created_at"), F.when(is_closed, F.col("closed_at")).otherwise(end)).alias("day"),
        is_closed.alias("is_closed"),
    )
    per_day = ages.groupBy("cohort_year", "day").agg(F.count(F.lit(1)).alias("issues"), F.count_if("is_closed").alias("closed"))
    cohort = Window.partitionBy("cohort_year")
    at_risk = per_day.withColumn("at_risk", F.sum("issues").over(cohort.orderBy(F.col("day").desc()))).filter("closed > 0")
    open_after = F.product(1 - F.col("closed") / F.col("at_risk")).over(cohort.orderBy("day"))
    return at_risk.select("cohort_year", "day", "at_risk", "closed", open_after.alias("share_open"))


def _validity(raw: DataFrame, typed) -> DataFrame:
    """Typed rows of all snapshots, valid from ``loaded_at`` until ``replaced_at`` (null: still valid)."""
    rows = typed(snapshot_per_load(raw), keep=["record_id", "loaded_at"])
    return rows.withColumn("replaced_at", F.lead("loaded_at").over(Window.partitionBy("record_id").orderBy("loaded_at")))


def _counted(snapshots: DataFrame, at: str, name: str, counts: Column) -> DataFrame:
    """Per month of ``at``: records as the first build after the month saw them, and as they are now."""
    month = period_start("month", at)
    first_build = month + F.expr("interval 1 month") + F.expr("interval 1 day")
    seen_first = (F.col("loaded_at") < first_build) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= first_build))
    return (
        snapshots.filter(counts & F.col(at).isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.count_if(seen_first).alias(f"{name}_first"), F.count_if(F.col("replaced_at").isNull()).alias(f"{name}_now"))
    )


def kpi_restatements_monthly(raw_issues: DataFrame, raw_pull_requests: DataFrame, p: Params) -> DataFrame:
    """Issues opened and closed and pull requests merged per month: first published and now.

    The first build after a month runs on the second day of the next one and
    sees what was loaded before. Every snapshot is valid for one stretch of time,
    so both figures of all months come from one pass over the snapshots.
    """
    issues = facts.int_issues(_validity(raw_issues, staging.typed_issues), keep=("loaded_at", "replaced_at"))
    merges = _validity(raw_pull_requests, staging.typed_pull_requests).withColumn("is_merged", F.col("merged_at").isNotNull())
    parts = [
        _counted(issues, "created_at", "opened", F.lit(True)),
        _counted(issues, "closed_at", "closed", F.lit(True)),
        _counted(kpis.eligible_merges(merges), "merged_at", "merged", F.col("pr_number").isNotNull()),
    ]
    last = kpis.current_period("month", p) - F.expr("interval 1 month")
    months = raw_issues.sparkSession.range(1).select(
        F.explode(F.sequence(period_start("month", utc_instant(p.start_date)), last, F.expr("interval 1 month"))).alias("month")
    )
    for part in parts:
        months = months.join(part, "month", "left")
    return months.na.fill(0)
