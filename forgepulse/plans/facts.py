"""Transaction facts of pull requests and issues (and their intermediate views)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgepulse.plans.staging import STG_GITHUB_ISSUES_SQL, STG_GITHUB_PULL_REQUESTS_SQL

#: The fields of each fact, over its staging relation. Merged and closed follow from the times, never from state.
PULL_REQUEST_FIELDS = {
    "pr_number": "pr_number",
    "author_id": "author_id",
    "is_bot": "is_bot",
    "is_draft": "is_draft",
    "state": "state",
    "created_at": "created_at",
    "merged_at": "merged_at",
    "is_merged": "merged_at is not null",
    "cycle_time_hours": "{hours}(created_at, merged_at)",
    "commit_count": "commit_count",
}
ISSUE_FIELDS = {
    "issue_number": "issue_number",
    "author_id": "author_id",
    "is_bot": "is_bot",
    "state": "state",
    "created_at": "created_at",
    "closed_at": "closed_at",
    "is_closed": "closed_at is not null",
    "resolution_time_hours": "{hours}(created_at, closed_at)",
    "comment_count": "comment_count",
    "labels": "labels",
}


def _fields(fields: dict[str, str], hours: str = "timestampdiff(HOUR, ") -> list[str]:
    """SQL expressions of a fact's fields; ``hours`` starts the call that counts whole hours."""
    return [f"{value.replace('{hours}(', hours)} as {name}" for name, value in fields.items()]


def int_pull_requests(stg_pull_requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds the merge flag and whole cycle hours, truncated toward zero."""
    return stg_pull_requests.selectExpr(*keep, *_fields(PULL_REQUEST_FIELDS))


def int_issues(stg_issues: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds the closed flag and whole resolution hours, truncated toward zero."""
    return stg_issues.selectExpr(*keep, *_fields(ISSUE_FIELDS))


# The published views, as SQL over the staging tables; ``{staging}`` is the
# staging namespace.
INT_PULL_REQUESTS_VIEW = f"select {', '.join(_fields(PULL_REQUEST_FIELDS))} from {{staging}}.stg_github_pull_requests"
INT_ISSUES_VIEW = f"select {', '.join(_fields(ISSUE_FIELDS))} from {{staging}}.stg_github_issues"

fact_pull_requests = int_pull_requests
fact_issues = int_issues


# Oracle SQL (DuckDB dialect); ``date_sub`` counts whole elapsed hours,
# truncated toward zero.
_DUCKDB_HOURS = "date_sub('hour', "
FACT_PULL_REQUESTS_SQL = f"select {', '.join(_fields(PULL_REQUEST_FIELDS, _DUCKDB_HOURS))} from ({STG_GITHUB_PULL_REQUESTS_SQL})"
FACT_ISSUES_SQL = f"select {', '.join(_fields(ISSUE_FIELDS, _DUCKDB_HOURS))} from ({STG_GITHUB_ISSUES_SQL})"
