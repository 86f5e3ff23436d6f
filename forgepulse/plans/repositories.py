"""Models of several repositories in one build, each row keyed by its repository.

Repositories can share a commit, through forks for instance, so a record is
known by repository and record id together. A person active in two repositories
has a row in each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.columns import period_start, repository
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.params import Params
from forgepulse.plans import contributors, docs, facts, kpis, staging
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse

BY = ("repo",)


def latest_of_each_repository(raw: DataFrame) -> DataFrame:
    """The latest snapshot of every record of every repository."""
    return latest_snapshot(raw.withColumn("repo", repository(F.get_json_object("data", "$.url"))), "repo", "record_id")


def _by_month_and_author(fact: DataFrame, time: str, month: str) -> DataFrame:
    """A fact in the order in which it is stored: by month, then by author, however many rows one of them has."""
    dated = fact.withColumn(month, F.to_date(period_start("month", time)))
    return dated.repartitionByRange(month, "author_id", "created_at").sortWithinPartitions(month, "author_id")


def build(raw: RawTables, wh: Warehouse, p: Params) -> dict[str, DataFrame]:
    """Publish staging, dimension, facts and marts of all repositories.

    Pull requests are partitioned by month of merge and issues by month of
    creation, both clustered by author.
    """

    def publish(layer: str, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        return wh.publish_table(rows, layer, name, docs.TABLES[name], docs.COLUMNS, partition_by)

    commits = publish(
        "staging", "stg_github_commits", staging.typed_commits(latest_of_each_repository(raw.commits), BY)
    )
    pull_requests = publish(
        "staging", "stg_github_pull_requests",
        staging.typed_pull_requests(latest_of_each_repository(raw.pull_requests), BY),
    )
    issues = publish("staging", "stg_github_issues", staging.typed_issues(latest_of_each_repository(raw.issues), BY))

    dim = publish("marts", "dim_contributors", contributors.dim_contributors(commits, pull_requests, p, BY))
    merged = _by_month_and_author(facts.fact_pull_requests(pull_requests, BY), "merged_at", "merged_month")
    opened = _by_month_and_author(facts.fact_issues(issues, BY), "created_at", "created_month")
    fact_prs = publish("marts", "fact_pull_requests", merged, "merged_month")
    fact_issues = publish("marts", "fact_issues", opened, "created_month")
    marts = {
        "fact_issues_monthly": kpis.fact_issues_monthly(fact_issues, p, BY),
        "fact_pull_requests_monthly": kpis.fact_pull_requests_monthly(fact_prs, p, BY),
        "mart_contributor_concentration": kpis.mart_contributor_concentration(fact_prs, p, BY),
        "mart_contributor_activity": kpis.mart_contributor_activity(dim, fact_prs, fact_issues, BY),
    }
    published = {name: publish("marts", name, rows) for name, rows in marts.items()}
    return published | {"dim_contributors": dim, "fact_pull_requests": fact_prs, "fact_issues": fact_issues}


def kpi_rows(models: dict[str, DataFrame]) -> DataFrame:
    """The three KPIs side by side: repository, KPI, period, value and change from the row before."""

    def rows(model: str, kpi: str, period: str, change: F.Column) -> DataFrame:
        value = F.col(kpi).cast("double").alias("value")
        return models[model].select(
            "repo", F.lit(kpi).alias("kpi"), F.col(period).alias("period"), value, change.cast("double").alias("change")
        )

    return reduce(DataFrame.unionByName, [
        rows("fact_issues_monthly", "closed_to_opened_ratio", "month", F.col("ratio_mom_change")),
        rows("fact_pull_requests_monthly", "avg_cycle_time_hours", "month", F.col("cycle_time_mom_change")),
        rows("mart_contributor_concentration", "contributors_for_80pct", "quarter", F.lit(None)),
    ])
