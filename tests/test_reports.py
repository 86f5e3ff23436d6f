"""Reports, history and checks equal their brute-force oracle SQL."""

import pytest

from forgepulse import jobs
from forgepulse.plans import analytics, history, quality
from tests.compare import assert_same

CASES = [
    ("issues_monthly_filled", analytics.ISSUES_MONTHLY_FILLED_SQL),
    ("issues_by_label_monthly", analytics.ISSUES_BY_LABEL_MONTHLY_SQL),
    ("open_issue_backlog_monthly", analytics.OPEN_ISSUE_BACKLOG_MONTHLY_SQL),
    ("top_contributors_per_quarter", analytics.TOP_CONTRIBUTORS_PER_QUARTER_SQL),
    ("abandoned_pull_requests_monthly", analytics.ABANDONED_PULL_REQUESTS_MONTHLY_SQL),
    ("pr_cycle_time_percentiles_monthly", analytics.PR_CYCLE_TIME_PERCENTILES_MONTHLY_SQL),
    ("stale_open_pull_requests", analytics.STALE_OPEN_PULL_REQUESTS_SQL),
    ("first_pr_outcomes", analytics.FIRST_PR_OUTCOMES_SQL),
    ("merged_pr_commit_links", analytics.MERGED_PR_COMMIT_LINKS_SQL),
    ("merges_per_merger_quarterly", analytics.MERGES_PER_MERGER_QUARTERLY_SQL),
    ("commit_activity_monthly", analytics.COMMIT_ACTIVITY_MONTHLY_SQL),
    ("weekday_hour_commit_activity", analytics.WEEKDAY_HOUR_COMMIT_ACTIVITY_SQL),
    ("new_contributors_monthly", analytics.NEW_CONTRIBUTORS_MONTHLY_SQL),
    ("contributor_retention_quarterly", analytics.CONTRIBUTOR_RETENTION_QUARTERLY_SQL),
    ("rolling_90d_active_contributors", analytics.ROLLING_90D_ACTIVE_CONTRIBUTORS_SQL),
    ("time_to_first_merge", analytics.TIME_TO_FIRST_MERGE_SQL),
    ("bot_share_monthly", analytics.BOT_SHARE_MONTHLY_SQL),
    ("issue_resolution_by_label", analytics.ISSUE_RESOLUTION_BY_LABEL_SQL),
    ("label_cooccurrence", analytics.LABEL_COOCCURRENCE_SQL),
    ("dim_users", analytics.DIM_USERS_SQL),
    ("login_history", analytics.LOGIN_HISTORY_SQL),
    ("pull_request_snapshot_history", history.PULL_REQUEST_SNAPSHOT_HISTORY_SQL),
    ("reopened_issues", history.REOPENED_ISSUES_SQL),
    ("draft_to_ready_pull_requests", history.DRAFT_TO_READY_PULL_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_oracle_sql(spark, data_root, scale, name, sql):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_kpi_summary_joins_both_monthly_kpis(spark, data_root):
    folder = f"{data_root}/odd"
    want = {}
    for r in jobs.fact_issues_monthly(spark, folder).collect():
        want.setdefault(r["month"], {}).update(r.asDict())
    for r in jobs.fact_pull_requests_monthly(spark, folder).collect():
        want.setdefault(r["month"], {}).update(r.asDict())
    got = [r.asDict() for r in jobs.monthly_kpi_summary(spark, folder).collect()]
    assert {r["month"] for r in got} == want.keys() and len(got) == len(want)
    assert all(r[c] == want[r["month"]].get(c) for r in got for c in r)


def test_checks_find_planted_faults(spark):
    # made-up relations: one null and one repeated key in a single table, all others clean
    columns = {}
    for table, column in quality.NOT_NULL + quality.UNIQUE:
        columns.setdefault(table, []).append(column)
    clean = {t: spark.createDataFrame([tuple(f"{c}{i}" for c in set(cs)) for i in range(3)], sorted(set(cs), key=list(set(cs)).index)) for t, cs in columns.items()}
    clean["fact_issues"] = spark.createDataFrame([("7",), ("7",), (None,), (None,), ("8",)], "issue_number string")
    report = {(r["table_name"], r["column_name"], r["check"]): (r["failures"], r["passed"]) for r in quality.quality_report(clean).collect()}
    assert len(report) == 35
    assert {k: v for k, v in report.items() if not v[1]} == {
        ("fact_issues", "issue_number", "not_null"): (2, False), ("fact_issues", "issue_number", "unique"): (1, False)
    }
    assert [tuple(r) for r in quality.check_unique(clean).collect()] == [("fact_issues", "issue_number", "7", 2)]


def test_contributor_activity_is_ordered(spark, data_root):
    counts = [r["total_prs"] for r in jobs.mart_contributor_activity(spark, f"{data_root}/sf0.1").collect()]
    assert len(counts) > 10 and counts == sorted(counts, reverse=True)
