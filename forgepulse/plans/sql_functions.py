"""The KPIs as SQL table functions over the published facts, with their parameters in the call.

An analyst can ask for a KPI at any reporting date, start date, coverage threshold or
activity window, for example ``select * from contributor_concentration(as_of =>
timestamp '2025-02-10', threshold => 0.5)``. Parameters left out keep the values
that the build uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forgepulse.params import Params
from forgepulse.sources.warehouse import Warehouse

#: Signature and body of each function. ``{marts}`` is the namespace of the published facts.
FUNCTIONS = {
    "issues_monthly": (
        "as_of timestamp default {as_of}, start_date timestamp default {start_date}",
        "month timestamp, opened_count bigint, closed_count bigint, closed_to_opened_ratio double, ratio_mom_change double",
        """
with flows as (
  select month, sum(opened) as opened_count, sum(closed) as closed_count
  from (
    select date_trunc('month', created_at) as month, 1 as opened, 0 as closed from {marts}.fact_issues
    union all
    select date_trunc('month', closed_at), 0, 1 from {marts}.fact_issues
  )
  where month >= issues_monthly.start_date and month < date_trunc('month', issues_monthly.as_of)
  group by month
),
ratios as (select *, try_divide(cast(closed_count as double), opened_count) as ratio from flows)
select month, opened_count, closed_count, ratio, ratio - lag(ratio) over (order by month) from ratios
""",
    ),
    "pull_requests_monthly": (
        "as_of timestamp default {as_of}, start_date timestamp default {start_date}",
        "month timestamp, total_merged_prs bigint, avg_cycle_time_hours double, cycle_time_mom_change double",
        """
with merges as (
  select date_trunc('month', merged_at) as month, count(pr_number) as total, avg(cycle_time_hours) as hours
  from {marts}.fact_pull_requests
  where is_merged and not is_draft and not is_bot and merged_at < date_trunc('month', pull_requests_monthly.as_of)
  group by 1
)
select month, total, hours, hours - lag(hours) over (order by month)
from merges where month >= pull_requests_monthly.start_date
""",
    ),
    # Authors are first counted by their number of merges, so no window holds all authors of a quarter. Of those
    # with equally many merges, as many are needed as bring the total to the threshold.
    "contributor_concentration": (
        "as_of timestamp default {as_of}, start_date timestamp default {start_date}, threshold double default {threshold}",
        "quarter timestamp, total_quarter_prs bigint, total_contributors bigint, contributors_needed bigint",
        """
with authors as (
  select date_trunc('quarter', merged_at) as quarter, author_id, count(pr_number) as merges
  from {marts}.fact_pull_requests
  where is_merged and not is_draft and not is_bot
    and merged_at >= contributor_concentration.start_date and merged_at < date_trunc('quarter', contributor_concentration.as_of)
  group by 1, 2
),
levels as (select quarter, merges, count(*) as members from authors group by quarter, merges),
reached as (
  select *,
    sum(merges * members) over (partition by quarter order by merges desc) - merges * members as total_before,
    sum(members) over (partition by quarter order by merges desc) - members as members_before,
    sum(merges * members) over (partition by quarter) as total,
    sum(members) over (partition by quarter) as all_members
  from levels
),
needed as (
  select quarter, total, all_members, members_before + aggregate(
    sequence(greatest(1, cast(ceil((contributor_concentration.threshold * total - total_before) / merges) as int) - 1),
             greatest(1, cast(ceil((contributor_concentration.threshold * total - total_before) / merges) as int) + 1)),
    cast(null as int),
    (found, more) -> coalesce(found, if(cast(total_before + more * merges as double) / total >= contributor_concentration.threshold, more, null))
  ) as needed
  from reached
  where total > 0 and merges > 0 and cast(total_before as double) / total < contributor_concentration.threshold
    and cast(total_before + merges * members as double) / total >= contributor_concentration.threshold
)
select quarter, total, all_members, needed from needed
""",
    ),
    "contributors": (
        "as_of timestamp default {as_of}, active_months int default {active_months}",
        "author_id string, author_login string, is_bot boolean, first_contribution_at timestamp, last_contribution_at timestamp, is_active boolean",
        """
select author_id, author_login, is_bot, first_contribution_at, last_contribution_at,
       to_date(last_contribution_at) >= add_months(to_date(contributors.as_of), -contributors.active_months)
from {marts}.dim_contributors
""",
    ),
}


def publish_functions(spark: SparkSession, wh: Warehouse, p: Params) -> list[str]:
    """Create or replace the KPI functions of this session; returns their names."""
    marts = wh.ensure_namespace("marts")
    values = {
        "marts": marts, "as_of": f"timestamp '{p.as_of}'", "start_date": f"timestamp '{p.start_date}'",
        "threshold": f"{p.threshold}D", "active_months": p.active_months,
    }
    for name, (parameters, columns, body) in FUNCTIONS.items():
        spark.sql(f"create or replace temporary function {name}({parameters.format(**values)}) returns table ({columns}) return {body.format(**values)}")
    return list(FUNCTIONS)
