"""Survival, restatements, field inventory and erasure on small rows made up for these tests."""

import datetime as dt
import json

import pytest

from forgepulse import jobs, schemas
from forgepulse.params import DEFAULT
from forgepulse.plans import trends
from forgepulse.sources import payloads


def _raw(spark, rows):
    return spark.createDataFrame([(i, json.dumps(d), dt.datetime.fromisoformat(at), "b") for i, d, at in rows], schemas.RAW)


def test_survival_counts_open_issues(spark):
    day = "2024-01-{:02d} 00:00:00"
    times = [(1, 3), (1, 3), (1, 6), (1, None), (5, 2), (None, 4)]  # the last two are left out
    rows = [(day.format(a) if a else None, day.format(b) if b else None) for a, b in times]
    issues = spark.createDataFrame(rows, "created_at string, closed_at string").selectExpr("timestamp(created_at) created_at", "timestamp(closed_at) closed_at")
    got = {r["day"]: tuple(r)[2:] for r in trends.issue_closure_survival(issues, DEFAULT).collect()}
    assert got == {2: (4, 2, pytest.approx(0.5)), 5: (2, 1, pytest.approx(0.25))}


def test_restatements_separate_first_and_present_figures(spark):
    def issue(created, closed=None):
        return {"number": 1, "created_at": created, "closed_at": closed}

    def pull(merged):
        return {"number": 2, "draft": False, "merged_at": merged, "user": {"login": "ann", "id": 1, "type": "User"}}

    issues = _raw(spark, [
        ("1", issue("2024-01-05T00:00:00Z", "2024-01-09T00:00:00Z"), "2024-01-10"),
        ("1", issue("2024-01-05T00:00:00Z"), "2024-03-01"),  # reopened
        ("2", issue("2024-01-31T00:00:00Z"), "2024-02-01 23:59:59"),
        ("3", issue("2024-01-31T00:00:00Z"), "2024-02-02"),  # too late for the first build
    ])
    issues = issues.unionByName(issues)
    pulls = _raw(spark, [("9", pull(None), "2024-01-10"), ("9", pull("2024-01-20T00:00:00Z"), "2024-02-10")])
    rows = trends.kpi_restatements_monthly(issues, pulls, DEFAULT).collect()
    assert len(rows) == 42
    got = {r["month"].strftime("%Y-%m"): tuple(r)[1:] for r in rows if any(tuple(r)[1:])}
    assert got == {"2024-01": (2, 3, 1, 0, 0, 1)}


def test_present_figures_equal_the_published_kpis(spark, data_root):
    folder = f"{data_root}/odd"
    now = {r["month"]: r for r in jobs.kpi_restatements_monthly(spark, folder).collect()}
    for r in jobs.fact_issues_monthly(spark, folder).collect():
        assert (now[r["month"]]["opened_now"], now[r["month"]]["closed_now"]) == (r["opened_count"], r["closed_count"])
    for r in jobs.fact_pull_requests_monthly(spark, folder).collect():
        assert now[r["month"]]["merged_now"] == r["total_merged_prs"]


def test_field_inventory(spark):
    rows = [('{"a":[{"b":1},{"b":"x"},{"b":2}],"c":{}}', 1), ('{"a":null,"a":true}', 2), ("[NaN]", 3), (None, 4), ("", 5)]
    raw = spark.createDataFrame([("1", t, dt.datetime(2024, 1, d), "b") for t, d in rows], schemas.RAW)
    got = {(r["json_path"], r["json_type"]): (r["rows_seen"], r["first_loaded_at"].day, r["last_loaded_at"].day)
           for r in payloads.payload_schema_drift({"t": raw}).collect()}
    assert got == {
        ("$", "object"): (2, 1, 2), ("$", "invalid"): (3, 3, 5), ("$.a", "array"): (1, 1, 1), ("$.a[]", "object"): (1, 1, 1),
        ("$.a[].b", "number"): (1, 1, 1), ("$.a[].b", "string"): (1, 1, 1), ("$.c", "object"): (1, 1, 1),
        ("$.a", "null"): (1, 2, 2), ("$.a", "boolean"): (1, 2, 2),
    }


def test_erasure_reaches_nested_accounts_and_commit_names():
    person, other = {"login": "ann", "id": 7}, {"login": "bob", "id": 8}
    commit = {"author": {"name": "Ann", "email": "a@example.org", "date": "d"}, "committer": {"name": "Bob", "date": "d"}}
    text = json.dumps({"author": person, "committer": other, "commit": commit, "seen": [other, person | {"login": "ann2", "id": "7"}], "n": 7})
    once = payloads.without_account(text, "7")
    assert json.loads(once) == {
        "author": None, "committer": other, "seen": [other, None], "n": 7,
        "commit": {"author": {"name": None, "email": None, "date": "d"}, "committer": {"name": "Bob", "date": "d"}},
    }
    assert payloads.without_account(once, "7") == once
    for same in (None, "", "7", "{7", '{"id": 7}'):
        assert payloads.without_account(same, "7") == same


def test_nightly_refresh_reports_fifteen_relations(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["name"]: r for r in jobs.nightly_refresh(spark, folder).collect()}
    appended = {r["table_name"]: r["rows_appended"] for r in jobs.load_run(spark, folder).collect()}
    assert len(got) == 15 and got["int_issues"]["failed_checks"] == 0
    for table, more in appended.items():
        assert got[table]["row_count"] == spark.read.parquet(f"{folder}/{table}.parquet").count() + more
