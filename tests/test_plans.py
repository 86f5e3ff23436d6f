"""Physical plans keep the intended shape: one JSON parse per payload, the
latest-snapshot limit applied before the shuffle, and column pruning at the scan."""

from forgepulse import jobs
from forgepulse.plans import staging
from forgepulse.plans.maintenance import load_watermarks
from forgepulse.sources.tables import RawTables


def test_staging_parses_once_and_limits_before_the_shuffle(spark, data_root):
    raw = RawTables.load(spark, f"{data_root}/sf0.01")
    for stg in (
        staging.stg_github_commits(raw.commits),
        staging.stg_github_pull_requests(raw.pull_requests),
        staging.stg_github_issues(raw.issues),
    ):
        plan = stg._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("from_json") == 1
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_watermarks_read_only_the_payload_column(spark, data_root):
    raw = RawTables.load(spark, f"{data_root}/sf0.01").by_name()
    plan = load_watermarks(raw, "2019-01-01")._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<data:string>" in plan or "struct<data:string>" in plan


def test_reports_with_filters_parse_each_payload_once(spark, data_root):
    for report, tables in ((jobs.bot_share_monthly, 3), (jobs.stale_open_pull_requests, 1), (jobs.commit_activity_monthly, 1)):
        plan = report(spark, f"{data_root}/sf0.01")._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("from_json") == tables
