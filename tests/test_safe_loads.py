"""Quarantined input, refilled load days and gated builds."""

import datetime as dt
import json

import pytest

from forgepulse import jobs, schemas
from forgepulse.params import DEFAULT
from forgepulse.plans import gate
from forgepulse.plans.models import ModelBuild
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse

NOW = dt.datetime(2026, 7, 16)


def pages(spark, *bodies):
    return spark.createDataFrame([(i, i + 1, NOW, b) for i, b in enumerate(bodies)], schemas.PAGES)


def item(number, time="2026-07-15T00:00:00Z", **more):
    return json.dumps({"id": number, "updated_at": time, **more})


def test_refilled_rows_of_real_tables(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.refill_lost_days(spark, folder)
    assert found.count() == found.select("table_name", "record_id").distinct().count() > 0


def test_what_reads_a_failed_relation_is_held_back(spark):
    # made-up issues: two records share a number, which the staging relation forbids
    issues = [(str(i), json.dumps({"id": i, "number": 1, "created_at": "2026-01-01T00:00:00Z"}), NOW, "b") for i in (1, 2)]
    empty = spark.createDataFrame([], schemas.RAW)
    wh = Warehouse.fresh(spark)
    earlier = ModelBuild(RawTables(empty, empty, empty), wh, DEFAULT)
    earlier.build_all()
    build = ModelBuild(RawTables(empty, empty, spark.createDataFrame(issues, schemas.RAW)), wh, DEFAULT)
    found = {r["name"]: tuple(r)[1:] for r in gate.gated_build(build).collect()}
    assert found["stg_github_issues"] == ("failed", 1, 2) and found["raw_issues"] == ("passed", 0, 2)
    skipped = {"int_issues", "fact_issues", "fact_issues_monthly", "mart_contributor_activity"}
    assert {n for n, r in found.items() if r == ("skipped", None, None)} == skipped
    assert all(r[0] == "passed" for n, r in found.items() if n not in skipped | {"stg_github_issues"}) and len(found) == 15
    assert wh.table("marts", "fact_issues").count() == 0  # the earlier version is still there


def test_gated_build_equals_a_full_build(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r["name"]: r for r in jobs.gated_build(spark, folder).collect()}
    counts = {r["name"]: r["row_count"] for r in jobs.full_build(spark, folder).collect()}
    assert {n: found[n]["row_count"] for n in counts if found[n]["status"] != "skipped"}.items() <= counts.items()
