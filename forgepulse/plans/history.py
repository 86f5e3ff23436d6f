"""Snapshot history: what each record looked like at every load.

The raw tables keep one row per record per load run. Here each record gets
one state per distinct load time (ties resolved like staging: greatest
batch_id, then greatest data), ordered by load time. Windows are keyed by
record, so a window holds at most one row per load run of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.snapshots import snapshot_per_load
from forgepulse.plans.staging import typed_issues, typed_pull_requests

KEEP = ["record_id", "loaded_at", "batch_id"]


def pull_request_snapshot_history(raw_pull_requests: DataFrame) -> DataFrame:
    """Type-2 history: every stored state of each pull request with its validity by load time."""
    states = typed_pull_requests(snapshot_per_load(raw_pull_requests), keep=KEEP)
    nxt = F.lead("loaded_at").over(Window.partitionBy("record_id").orderBy("loaded_at"))
    return states.select(
        "record_id", "pr_number", "state", "is_draft", "merged_at",
        F.col("loaded_at").alias("valid_from"), nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def reopened_issues(raw_issues: DataFrame) -> DataFrame:
    """Issues whose closed_at was set in one snapshot and cleared in the next."""
    states = typed_issues(snapshot_per_load(raw_issues), keep=KEEP)
    prev_closed = F.lag("closed_at").over(Window.partitionBy("record_id").orderBy("loaded_at"))
    marked = states.withColumn("_reopen", prev_closed.isNotNull() & F.col("closed_at").isNull())
    latest = F.max(F.struct("loaded_at", "issue_number", "closed_at"))
    per_record = marked.groupBy("record_id").agg(
        F.count_if("_reopen").alias("reopen_count"),
        F.min("closed_at").alias("first_closed_at"),
        latest.alias("_latest"),
    )
    return per_record.filter(F.col("reopen_count") > 0).select(
        "record_id",
        F.col("_latest.issue_number").alias("issue_number"),
        "reopen_count",
        "first_closed_at",
        F.col("_latest.closed_at").isNull().alias("currently_open"),
    )


def draft_to_ready_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Pull requests first seen as drafts and later seen ready for review."""
    states = typed_pull_requests(snapshot_per_load(raw_pull_requests), keep=KEEP)
    by_record = Window.partitionBy("record_id")
    first_draft = F.min(F.when(F.col("is_draft"), F.col("loaded_at"))).over(by_record)
    marked = states.withColumn("_first_draft", first_draft)
    per_record = marked.groupBy("record_id").agg(
        F.min("_first_draft").alias("first_draft_loaded_at"),
        F.min(
            F.when(~F.col("is_draft") & (F.col("loaded_at") > F.col("_first_draft")), F.col("loaded_at"))
        ).alias("ready_loaded_at"),
        F.max(F.struct("loaded_at", "pr_number", "merged_at")).alias("_latest"),
    )
    return per_record.filter(F.col("ready_loaded_at").isNotNull()).select(
        "record_id",
        F.col("_latest.pr_number").alias("pr_number"),
        "first_draft_loaded_at",
        "ready_loaded_at",
        F.col("_latest.merged_at").isNotNull().alias("merged"),
    )


# Oracle SQL (DuckDB dialect).
def _per_load_sql(table: str) -> str:
    return (
        f"select * from {table} qualify row_number() over "
        "(partition by record_id, loaded_at order by batch_id desc, data desc) = 1"
    )


def _ts(path: str) -> str:
    return f"try_cast(json_extract_string(data, '$.{path}') as timestamptz) at time zone 'UTC'"


PULL_REQUEST_SNAPSHOT_HISTORY_SQL = f"""
select record_id, json_extract_string(data, '$.number') as pr_number, json_extract_string(data, '$.state') as state,
       case json_extract_string(data, '$.draft') when 'true' then true when 'false' then false end as is_draft,
       {_ts("merged_at")} as merged_at,
       loaded_at as valid_from,
       lead(loaded_at) over (partition by record_id order by loaded_at) as valid_to,
       lead(loaded_at) over (partition by record_id order by loaded_at) is null as is_current
from ({_per_load_sql("raw_pull_requests")})
"""

REOPENED_ISSUES_SQL = f"""
with t as (select record_id, loaded_at, json_extract_string(data, '$.number') as num, {_ts("closed_at")} as closed
           from ({_per_load_sql("raw_issues")})),
r as (select *, lag(closed) over (partition by record_id order by loaded_at) as prev from t),
a as (select record_id, count(*) filter (where prev is not null and closed is null) as reopen_count,
             min(closed) as first_closed_at from r group by 1),
latest as (select record_id, num, closed from t
           qualify row_number() over (partition by record_id order by loaded_at desc) = 1)
select a.record_id, latest.num as issue_number, a.reopen_count::bigint as reopen_count, a.first_closed_at,
       latest.closed is null as currently_open
from a join latest on latest.record_id = a.record_id where a.reopen_count > 0
"""

DRAFT_TO_READY_PULL_REQUESTS_SQL = f"""
with t as (select record_id, loaded_at, json_extract_string(data, '$.number') as num,
                  json_extract_string(data, '$.draft') as dr, {_ts("merged_at")} as m
           from ({_per_load_sql("raw_pull_requests")})),
fd as (select record_id, min(loaded_at) as fd from t where dr = 'true' group by 1),
rd as (select t.record_id, min(t.loaded_at) as rd from t join fd on fd.record_id = t.record_id
       where t.dr = 'false' and t.loaded_at > fd.fd group by 1),
latest as (select record_id, num, m from t qualify row_number() over (partition by record_id order by loaded_at desc) = 1)
select rd.record_id, latest.num as pr_number, fd.fd as first_draft_loaded_at, rd.rd as ready_loaded_at,
       latest.m is not null as merged
from rd join fd on fd.record_id = rd.record_id join latest on latest.record_id = rd.record_id
"""
