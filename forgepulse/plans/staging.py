"""Staging: one typed row per record, from its latest raw snapshot.

Each payload is parsed once with a declared schema (``from_json``); all
fields are then plain struct accesses on the parsed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse import schemas
from forgepulse.functions.columns import bot_flag, iso_utc
from forgepulse.operators.snapshots import latest_snapshot

COMMIT_COLUMNS = [
    "authored_at", "author_login", "author_id", "commit_sha", "is_merge_commit", "is_bot",
]
PULL_REQUEST_COLUMNS = [
    "created_at", "updated_at", "closed_at", "merged_at", "author_login", "author_id",
    "is_bot", "state", "is_draft", "pr_number", "merge_commit_sha", "commit_count",
]
ISSUE_COLUMNS = [
    "issue_number", "title", "state", "created_at", "closed_at", "updated_at",
    "author_login", "author_id", "is_bot", "comment_count", "labels",
]


def parsed_once(snapshots: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """The payload of each envelope row as a struct ``p``.

    A filter that a report puts on a parsed field would be pushed below a plain
    projection, with a second parse inside the filter. It stays above a generator,
    so the payload goes through one that gives a single row.
    """
    return snapshots.select(*(keep or []), F.explode(F.array(F.from_json("data", schema))).alias("p"))


def typed_commits(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed commit columns of each envelope row (no deduplication)."""
    parsed = parsed_once(snapshots, schemas.COMMIT_PAYLOAD, keep)
    parents = F.col("p.parents")
    return parsed.select(
        *(keep or []),
        iso_utc(F.col("p.commit.author.date")).alias("authored_at"),
        F.col("p.author.login").alias("author_login"),
        F.col("p.author.id").alias("author_id"),
        F.col("p.sha").alias("commit_sha"),
        (F.array_size(parents) > 1).alias("is_merge_commit"),
        bot_flag(F.col("p.author.type"), F.col("p.author.login")).alias("is_bot"),
    )


def typed_pull_requests(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed pull request columns of each envelope row (no deduplication)."""
    parsed = parsed_once(snapshots, schemas.PULL_REQUEST_PAYLOAD, keep)
    draft = F.col("p.draft")
    return parsed.select(
        *(keep or []),
        iso_utc(F.col("p.created_at")).alias("created_at"),
        iso_utc(F.col("p.updated_at")).alias("updated_at"),
        iso_utc(F.col("p.closed_at")).alias("closed_at"),
        iso_utc(F.col("p.merged_at")).alias("merged_at"),
        F.col("p.user.login").alias("author_login"),
        F.col("p.user.id").alias("author_id"),
        bot_flag(F.col("p.user.type"), F.col("p.user.login")).alias("is_bot"),
        F.col("p.state").alias("state"),
        F.when(draft == "true", True).when(draft == "false", False).alias("is_draft"),
        F.col("p.number").alias("pr_number"),
        F.col("p.merge_commit_sha").alias("merge_commit_sha"),
        F.col("p.commits").try_cast("bigint").alias("commit_count"),
    )


def typed_issues(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed issue columns of each envelope row (no deduplication)."""
    parsed = parsed_once(snapshots, schemas.ISSUE_PAYLOAD, keep)
    return parsed.select(
        *(keep or []),
        F.col("p.number").alias("issue_number"),
        F.col("p.title").alias("title"),
        F.col("p.state").alias("state"),
        iso_utc(F.col("p.created_at")).alias("created_at"),
        iso_utc(F.col("p.closed_at")).alias("closed_at"),
        iso_utc(F.col("p.updated_at")).alias("updated_at"),
        F.col("p.user.login").alias("author_login"),
        F.col("p.user.id").alias("author_id"),
        bot_flag(F.col("p.user.type"), F.col("p.user.login")).alias("is_bot"),
        F.col("p.comments").try_cast("bigint").alias("comment_count"),
        F.col("p.labels").alias("labels"),
    )


def stg_github_commits(raw_commits: DataFrame) -> DataFrame:
    """Latest snapshot per commit record, with author, author date and flags."""
    return typed_commits(latest_snapshot(raw_commits))


def stg_github_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Latest snapshot per pull request record, with lifecycle times and flags."""
    return typed_pull_requests(latest_snapshot(raw_pull_requests))


def stg_github_issues(raw_issues: DataFrame) -> DataFrame:
    """Latest snapshot per issue record, with times, author, counts and labels."""
    return typed_issues(latest_snapshot(raw_issues))


# Oracle SQL (DuckDB dialect) over the raw tables registered as views
# under their own names; tests compare each model with it. Timestamps are
# naive UTC.
LATEST_RAW_SQL = """
select * from {table}
qualify row_number() over (partition by record_id order by loaded_at desc, batch_id desc, data desc) = 1
"""

STG_GITHUB_COMMITS_SQL = f"""
select
  try_cast(json_extract_string(data, '$.commit.author.date') as timestamptz) at time zone 'UTC' as authored_at,
  json_extract_string(data, '$.author.login') as author_login,
  json_extract_string(data, '$.author.id') as author_id,
  json_extract_string(data, '$.sha') as commit_sha,
  case when json_type(data, '$.parents') = 'ARRAY' then json_array_length(data, '$.parents') > 1 end
    as is_merge_commit,
  json_extract_string(data, '$.author.type') = 'Bot'
    or lower(json_extract_string(data, '$.author.login')) like '%bot%' as is_bot
from ({LATEST_RAW_SQL.format(table="raw_commits")})
"""

STG_GITHUB_PULL_REQUESTS_SQL = f"""
select
  try_cast(json_extract_string(data, '$.created_at') as timestamptz) at time zone 'UTC' as created_at,
  try_cast(json_extract_string(data, '$.updated_at') as timestamptz) at time zone 'UTC' as updated_at,
  try_cast(json_extract_string(data, '$.closed_at') as timestamptz) at time zone 'UTC' as closed_at,
  try_cast(json_extract_string(data, '$.merged_at') as timestamptz) at time zone 'UTC' as merged_at,
  json_extract_string(data, '$.user.login') as author_login,
  json_extract_string(data, '$.user.id') as author_id,
  json_extract_string(data, '$.user.type') = 'Bot'
    or lower(json_extract_string(data, '$.user.login')) like '%bot%' as is_bot,
  json_extract_string(data, '$.state') as state,
  case json_extract_string(data, '$.draft') when 'true' then true when 'false' then false end as is_draft,
  json_extract_string(data, '$.number') as pr_number,
  json_extract_string(data, '$.merge_commit_sha') as merge_commit_sha,
  try_cast(json_extract_string(data, '$.commits') as bigint) as commit_count
from ({LATEST_RAW_SQL.format(table="raw_pull_requests")})
"""

STG_GITHUB_ISSUES_SQL = f"""
select
  json_extract_string(data, '$.number') as issue_number,
  json_extract_string(data, '$.title') as title,
  json_extract_string(data, '$.state') as state,
  try_cast(json_extract_string(data, '$.created_at') as timestamptz) at time zone 'UTC' as created_at,
  try_cast(json_extract_string(data, '$.closed_at') as timestamptz) at time zone 'UTC' as closed_at,
  try_cast(json_extract_string(data, '$.updated_at') as timestamptz) at time zone 'UTC' as updated_at,
  json_extract_string(data, '$.user.login') as author_login,
  json_extract_string(data, '$.user.id') as author_id,
  json_extract_string(data, '$.user.type') = 'Bot'
    or lower(json_extract_string(data, '$.user.login')) like '%bot%' as is_bot,
  try_cast(json_extract_string(data, '$.comments') as bigint) as comment_count,
  case when json_type(data, '$.labels') <> 'NULL' then json_extract(data, '$.labels')::varchar end as labels
from ({LATEST_RAW_SQL.format(table="raw_issues")})
"""
