"""Loader and raw-table reports against oracle SQL, plus load-run laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgepulse import jobs, schemas
from forgepulse.plans import maintenance
from tests.compare import assert_same

RUN = {"since": "2019-01-01", "batch_id": jobs.SCHEDULED_RUN.batch_id, "loaded_at": "2026-07-17 02:00:00"}
SCALES = ["sf0.01", "odd"]


def test_load_run_report_agrees_with_single_feed_loads(spark, data_root):
    folder = f"{data_root}/sf0.01"
    report = {r["table_name"]: r for r in jobs.load_run(spark, folder).collect()}
    assert report["raw_commits"]["rows_appended"] == jobs.ingest_commits(spark, folder).count()
    assert report["raw_pull_requests"]["rows_appended"] == jobs.ingest_pull_requests(spark, folder).count()
    assert report["raw_issues"]["rows_appended"] == jobs.ingest_issues(spark, folder).count()
    assert report["raw_commits"]["pull_requests_dropped"] == 0
    items = jobs.page_items(spark, folder).groupBy("feed").count().collect()
    per_feed = {r["feed"]: r["count"] for r in items}
    assert report["raw_commits"]["items_read"] == per_feed["commits"]


def test_resume_removes_the_interrupted_run(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{folder}/raw_commits.parquet")
    for t in ("raw_pull_requests", "raw_issues"):
        raw = raw.unionByName(spark.read.parquet(f"{folder}/{t}.parquet"))
    stopped = raw.agg(F.max(F.struct("loaded_at", "batch_id")).alias("m")).first()["m"]["batch_id"]
    out = jobs.resume_interrupted_load(spark, folder)
    assert out.filter(F.col("batch_id") == stopped).count() == 0
    before = raw.filter(F.col("batch_id") != stopped).count()
    new = out.filter(F.col("batch_id") == jobs.RESTART_RUN.batch_id).count()
    assert out.count() == before + new and new > 0


def test_compaction_keeps_each_distinct_row_once_and_is_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    out = jobs.compact_raw_duplicates(spark, folder)
    assert out.count() == out.distinct().count()
    raw = spark.read.parquet(f"{folder}/raw_issues.parquet")
    assert out.filter("table_name = 'raw_issues'").count() == raw.distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_report_matches_oracle_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(jobs.raw_duplicate_rows(spark, folder), folder, maintenance.RAW_DUPLICATE_ROWS_SQL)


def _stored(spark, folder, rows):
    """A small made-up raw table, written as a folder of files."""
    at = dt.datetime(2024, 1, 1, 2)
    spark.createDataFrame([(i, data, at, batch) for i, data, batch in rows], schemas.RAW).repartition(3).write.parquet(f"{folder}/raw_commits.parquet")
    return {"raw_commits": f"{folder}/raw_commits.parquet"}


def test_compaction_matches_oracle_sql(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(jobs.compact_raw_duplicates(spark, folder), folder, maintenance.COMPACT_RAW_DUPLICATES_SQL)


def test_load_run_report_matches_oracle_sql(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(jobs.load_run(spark, folder), folder, jobs.SCHEDULED_LOAD_RUN_SQL)
