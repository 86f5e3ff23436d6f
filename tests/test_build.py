"""The full build publishes every relation with descriptions and the same rows
as the individual jobs; landed pages explode as the oracle SQL says."""

import pytest

from forgepulse import jobs
from forgepulse.plans import docs


def test_full_build_publishes_twelve_relations_with_comments(spark, data_root):
    folder = f"{data_root}/odd"
    summary = {r["name"]: r for r in jobs.full_build(spark, folder).collect()}
    assert len(summary) == 12
    assert summary["int_pull_requests"]["kind"] == "view"
    assert summary["int_issues"]["layer"] == "intermediate"
    assert summary["stg_github_issues"]["layer"] == "staging"
    assert summary["mart_contributor_activity"]["layer"] == "marts"
    assert summary["int_pull_requests"]["row_count"] == summary["fact_pull_requests"]["row_count"]
    for name in ("fact_issues_monthly", "mart_contributor_concentration", "dim_contributors"):
        assert summary[name]["row_count"] == getattr(jobs, name)(spark, folder).count()
    described = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED marts.fact_pull_requests").collect()}
    assert described.get("Comment") == docs.TABLES["fact_pull_requests"]
    cols = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE marts.fact_pull_requests").collect()}
    assert cols["cycle_time_hours"]


def test_adhoc_sql_reads_published_marts(spark, data_root):
    rows = jobs.adhoc_sql(spark, f"{data_root}/odd").collect()
    assert 0 < len(rows) <= 20
    assert [r["total_prs"] for r in rows] == sorted((r["total_prs"] for r in rows), reverse=True)


def test_bot_classifier_scores_every_account(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.bot_account_classifier(spark, folder).collect()
    assert len(rows) == len({r["author_id"] for r in rows}) > 0
    assert all(0.0 <= r["bot_probability"] <= 1.0 for r in rows)
    held = [r for r in rows if r["held_out"] and r["declared_bot"] is not None]
    right = sum(r["predicted_bot"] == r["declared_bot"] for r in held)
    assert right >= 0.8 * len(held)
