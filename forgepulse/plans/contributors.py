"""Contributor and user dimensions, and login audits.

A contribution is a commit (timed by its author date) or a pull request
(timed by its creation), drafts and unmerged ones included. Issues are not
contributions for the contributor dimension; the user dimension adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.columns import utc_instant
from forgepulse.params import Params
from forgepulse.plans.staging import STG_GITHUB_COMMITS_SQL, STG_GITHUB_PULL_REQUESTS_SQL

DIM_CONTRIBUTOR_COLUMNS = [
    "author_id", "author_login", "is_bot", "first_contribution_at", "last_contribution_at", "is_active",
]


def contributions(stg_commits: DataFrame, stg_pull_requests: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Commits and pull requests pooled (duplicates kept), with known authors only."""
    commits = stg_commits.select(
        *by,
        "author_id", "author_login", "is_bot", F.col("authored_at").alias("contribution_at"),
        F.lit("commit").alias("source"),
    )
    prs = stg_pull_requests.select(
        *by,
        "author_id", "author_login", "is_bot", F.col("created_at").alias("contribution_at"),
        F.lit("pull_request").alias("source"),
    )
    return commits.unionByName(prs).filter(F.col("author_id").isNotNull())


def latest_login(time_col: str) -> F.Column:
    """Arg-max login: the login on the latest activity.

    Null times sort first in a struct comparison, so they lose to any known
    time; among equal times the greatest login wins and a null login loses.
    The aggregate keeps one small struct per author, whatever the volume.
    """
    return F.max(F.struct(F.col(time_col), F.col("author_login"))).getField("author_login")


def int_contributors(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, p: Params, by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per author: latest login, ever-a-bot, first/last contribution, active flag.

    ``by`` names further key columns, such as the repository, that keep authors apart.
    """
    per_author = contributions(stg_commits, stg_pull_requests, by).groupBy(*by, "author_id").agg(
        latest_login("contribution_at").alias("author_login"),
        F.max("is_bot").alias("is_bot"),
        F.min("contribution_at").alias("first_contribution_at"),
        F.max("contribution_at").alias("last_contribution_at"),
    )
    return with_activity(per_author, p, by)


def with_activity(per_author: DataFrame, p: Params, by: tuple[str, ...] = ()) -> DataFrame:
    """Add whether each author's last contribution lies in the activity window before as_of."""
    since = F.add_months(F.to_date(utc_instant(p.as_of)), -p.active_months)
    return per_author.select(
        *by,
        "author_id", "author_login", "is_bot", "first_contribution_at", "last_contribution_at",
        (F.to_date("last_contribution_at") >= since).alias("is_active"),
    )


dim_contributors = int_contributors


def activities(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Contributions plus opened issues (timed by creation), known authors only."""
    issues = stg_issues.select(
        "author_id", "author_login", "is_bot", F.col("created_at").alias("contribution_at"),
        F.lit("issue").alias("source"),
    ).filter(F.col("author_id").isNotNull())
    return contributions(stg_commits, stg_pull_requests).unionByName(issues)


def dim_users(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Every user, issue-only authors included, with an issue_only flag."""
    return activities(stg_commits, stg_pull_requests, stg_issues).groupBy("author_id").agg(
        latest_login("contribution_at").alias("author_login"),
        F.max("is_bot").alias("is_bot"),
        F.min("contribution_at").alias("first_activity_at"),
        F.max("contribution_at").alias("last_activity_at"),
        (F.count_if(F.col("source") != "issue") == 0).alias("issue_only"),
    )


def login_history(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Accounts seen under two or more logins, with when each login was seen."""
    seen = activities(stg_commits, stg_pull_requests, stg_issues).filter(F.col("author_login").isNotNull())
    pairs = seen.groupBy("author_id", "author_login").agg(
        F.min("contribution_at").alias("first_seen_at"),
        F.max("contribution_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("sightings"),
    )
    renamed = (
        pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("_logins")).filter("_logins >= 2").select("author_id")
    )
    return pairs.join(renamed, "author_id", "left_semi").select(
        "author_id", "author_login", "first_seen_at", "last_seen_at", "sightings"
    )


# Oracle SQL (DuckDB dialect).
CONTRIBUTIONS_SQL = f"""
select author_id, author_login, is_bot, authored_at as contribution_at, 'commit' as source
from ({STG_GITHUB_COMMITS_SQL})
union all
select author_id, author_login, is_bot, created_at as contribution_at, 'pull_request' as source
from ({STG_GITHUB_PULL_REQUESTS_SQL})
"""

DIM_CONTRIBUTORS_SQL = f"""
with c as (select * from ({CONTRIBUTIONS_SQL}) where author_id is not null),
login as (
  select author_id, author_login from c
  qualify row_number() over (
    partition by author_id
    order by contribution_at desc nulls last, author_login desc nulls last) = 1
)
select a.author_id, l.author_login, a.is_bot, a.first_contribution_at, a.last_contribution_at,
       cast(a.last_contribution_at as date) >= date '2026-04-15' as is_active
from (
  select author_id, bool_or(is_bot) as is_bot, min(contribution_at) as first_contribution_at,
         max(contribution_at) as last_contribution_at
  from c group by author_id
) a join login l using (author_id)
"""
