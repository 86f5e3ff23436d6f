"""Declared data-quality checks: not-null and uniqueness.

Checks run against relations by name. Every check of a relation is
evaluated in one aggregation pass; a failing check never stops the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ("record_id", "data", "loaded_at", "batch_id")

NOT_NULL: list[tuple[str, str]] = (
    [(t, c) for t in ("raw_commits", "raw_pull_requests", "raw_issues") for c in RAW_COLUMNS]
    + [
        ("stg_github_commits", "commit_sha"),
        ("stg_github_pull_requests", "pr_number"),
        ("stg_github_issues", "issue_number"),
        ("dim_contributors", "author_id"),
        ("dim_contributors", "author_login"),
        ("dim_contributors", "first_contribution_at"),
        ("dim_contributors", "last_contribution_at"),
        ("fact_pull_requests", "pr_number"),
        ("fact_issues", "issue_number"),
        ("fact_issues_monthly", "month"),
        ("fact_pull_requests_monthly", "month"),
        ("mart_contributor_concentration", "quarter"),
        ("mart_contributor_activity", "author_id"),
    ]
)

UNIQUE: list[tuple[str, str]] = [
    ("stg_github_commits", "commit_sha"),
    ("stg_github_pull_requests", "pr_number"),
    ("stg_github_issues", "issue_number"),
    ("dim_contributors", "author_id"),
    ("fact_pull_requests", "pr_number"),
    ("fact_issues", "issue_number"),
    ("fact_issues_monthly", "month"),
    ("fact_pull_requests_monthly", "month"),
    ("mart_contributor_concentration", "quarter"),
    ("mart_contributor_activity", "author_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _by_table(checks: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c in checks:
        out.setdefault(t, []).append(c)
    return out


def check_not_null(relations: Mapping[str, DataFrame], checks: Sequence[tuple[str, str]] = NOT_NULL) -> DataFrame:
    """One row per check: rows where the column is null, and whether it passed."""
    parts = []
    for table, cols in _by_table(checks).items():
        counts = relations[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(cols)])
        ).alias("s")
        parts.append(
            counts.select(stacked).select(
                F.lit(table).alias("table_name"), "s.column_name",
                F.col("s.failures").cast("bigint").alias("failures"),
            )
        )
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def check_unique(relations: Mapping[str, DataFrame], checks: Sequence[tuple[str, str]] = UNIQUE) -> DataFrame:
    """One row per check and non-null value seen more than once, with its count."""
    parts = [
        relations[table]
        .filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        for table, col in checks
    ]
    return _union(parts)


def quality_report(relations: Mapping[str, DataFrame]) -> DataFrame:
    """All 35 declared tests: not-null failures (rows) and unique failures (duplicated values)."""
    nn = check_not_null(relations).select("table_name", "column_name", F.lit("not_null").alias("check"), "failures")
    dups = check_unique(relations).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    declared = relations[UNIQUE[0][0]].sparkSession.createDataFrame(UNIQUE, "table_name string, column_name string")
    uq = declared.join(dups, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.lit("unique").alias("check"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
    return nn.unionByName(uq).withColumn("passed", F.col("failures") == 0)
