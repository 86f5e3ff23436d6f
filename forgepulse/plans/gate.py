"""A build that keeps bad data from spreading.

Each relation is checked as soon as it is built. What reads a failed relation isn't
built, so its last published version stays, and so on down the line; everything
else is carried on with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgepulse.plans import quality
from forgepulse.plans.models import ModelBuild

#: What each relation reads. Relations stand after those that they read.
READS = {
    "raw_commits": (),
    "raw_pull_requests": (),
    "raw_issues": (),
    "stg_github_commits": ("raw_commits",),
    "stg_github_pull_requests": ("raw_pull_requests",),
    "stg_github_issues": ("raw_issues",),
    "int_pull_requests": ("stg_github_pull_requests",),
    "int_issues": ("stg_github_issues",),
    "dim_contributors": ("stg_github_commits", "stg_github_pull_requests"),
    "fact_pull_requests": ("int_pull_requests",),
    "fact_issues": ("int_issues",),
    "fact_pull_requests_monthly": ("int_pull_requests",),
    "fact_issues_monthly": ("int_issues",),
    "mart_contributor_concentration": ("fact_pull_requests",),
    "mart_contributor_activity": ("dim_contributors", "fact_pull_requests", "fact_issues"),
}


def failed_checks(name: str, relation: DataFrame) -> int:
    """How many of the declared checks of a relation fail."""
    filled, unique = ([c for c in checks if c[0] == name] for checks in (quality.NOT_NULL, quality.UNIQUE))
    failed = quality.check_not_null({name: relation}, filled).filter("not passed").count() if filled else 0
    return failed + (quality.check_unique({name: relation}, unique).select("column_name").distinct().count() if unique else 0)


def gated_build(models: ModelBuild) -> DataFrame:
    """Build and check all relations in order; one row per relation with its status, failed checks and rows."""
    raw, status, report = models.raw.by_name(), {}, []
    for name, reads in READS.items():
        if any(status[r] != "passed" for r in reads):
            status[name] = "skipped"
            report.append((name, "skipped", None, None))
            continue
        relation = raw[name] if name in raw else getattr(models, name)()
        failed = failed_checks(name, relation)
        status[name] = "failed" if failed else "passed"
        report.append((name, status[name], failed, relation.count()))
    return models.wh.spark.createDataFrame(report, "name string, status string, failed_checks long, row_count long")
