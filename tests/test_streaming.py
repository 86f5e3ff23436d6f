"""Streaming jobs reach the batch result whatever the arrival order and
micro-batch split, and a restart repeats nothing."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse import jobs
from forgepulse.params import DEFAULT
from forgepulse.plans import staging
from forgepulse.session import new_run_dir
from forgepulse.sources.warehouse import Warehouse
from forgepulse.streaming import state_stream
from tests.compare import normalize


def _land_in_reverse(spark, folder, table, parts=4):
    """Split a raw table into files, newest loads first, in a fresh landing folder."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    ordered = raw.withColumn("_b", F.ntile(parts).over(Window.orderBy(F.col("loaded_at").desc(), "record_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{landing}/part{i}")
    return landing


def test_latest_state_matches_staging_under_reverse_arrival(spark, data_root):
    folder = f"{data_root}/odd"
    landing = _land_in_reverse(spark, folder, "raw_pull_requests")
    wh = Warehouse.fresh(spark)
    state = state_stream.StateTable(wh, "staging", "prs_live_test")
    ckpt = new_run_dir(spark, "stream-checkpoint")
    for i in range(1, 5):
        q = state_stream.stream_latest(spark, f"{landing}/part{i}", state, staging.typed_pull_requests, ckpt + f"/{i}")
        q.awaitTermination()
    got = normalize([tuple(r) for r in state.current().select(*staging.PULL_REQUEST_COLUMNS).collect()])
    want = normalize([tuple(r) for r in jobs.stg_github_pull_requests(spark, folder).collect()])
    assert got == want


def test_daily_counts_equal_batch_counts(spark, data_root):
    folder = f"{data_root}/odd"
    got = jobs.stream_daily_commit_counts(spark, folder)
    stg = jobs.stg_github_commits(spark, folder)
    want = (
        stg.filter(F.col("authored_at").isNotNull())
        .groupBy(F.to_date("authored_at").alias("day"), "author_id")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in want.collect()])


def test_small_batches_rewrite_only_their_buckets(spark, data_root):
    folder = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{folder}/raw_pull_requests.parquet")
    ordered = raw.withColumn("_b", F.ntile(40).over(Window.orderBy(F.col("loaded_at").desc(), "record_id")))
    for i in range(1, 41):
        ordered.filter(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    wh = Warehouse.fresh(spark)
    state = state_stream.StateTable(wh, "staging", "prs_live_buckets", buckets=64)
    q = state_stream.stream_latest(
        spark, landing, state, staging.typed_pull_requests, new_run_dir(spark, "stream-checkpoint")
    )
    q.awaitTermination()
    got = normalize([tuple(r) for r in state.current().select(*staging.PULL_REQUEST_COLUMNS).collect()])
    want = normalize([tuple(r) for r in jobs.stg_github_pull_requests(spark, folder).collect()])
    assert got == want


def test_many_small_batches_write_each_row_a_few_times(spark):
    # made-up snapshots: three of every record, in 24 batches with the newest first
    rows = spark.range(2400).select(
        F.concat(F.lit("r"), F.col("id") % 800).alias("record_id"), F.format_string('{"number": "%d"}', "id").alias("data"),
        F.timestamp_seconds(1_700_000_000 - F.col("id")).alias("loaded_at"), F.lit("run").alias("batch_id"),
    )
    state = state_stream.StateTable(Warehouse.fresh(spark), "staging", "prs_written")
    sink = state_stream.LatestStateSink(state, staging.typed_pull_requests)
    for i in range(24):
        sink(rows.filter(F.unix_timestamp("loaded_at").between(1_700_000_001 - 100 * (i + 1), 1_700_000_000 - 100 * i)), i)
    assert {r["pr_number"] for r in state.current().collect()} == {str(i) for i in range(800)}
    files = spark.read.option("recursiveFileLookup", True).parquet(state.wh.location("staging", "prs_written"))
    assert files.count() <= 3 * rows.count()


def test_daily_counts_match_oracle_sql(spark, data_root):
    from tests.compare import assert_same

    folder = f"{data_root}/sf0.01"
    assert_same(jobs.stream_daily_commit_counts(spark, folder), folder, jobs.STREAM_DAILY_COMMIT_COUNTS_SQL)
