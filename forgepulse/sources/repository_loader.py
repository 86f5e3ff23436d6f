"""One load run for several repositories whose pages land together.

Every repository is measured against its own watermark: with a common one, the
activity of a busy repository would hide new items of a quiet one. The repository
is read from each payload's url; payloads without one form a group of their own.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.columns import repository
from forgepulse.session import materialize
from forgepulse.sources.ingest import FEEDS, Feed, LoadRun, json_text_at, parse_items, wrap_envelope
from forgepulse.sources.pages import explode_pages
from forgepulse.sources.rawstore import RawStore


def watermarks(store: RawStore, feed: Feed) -> DataFrame:
    """The greatest stored timestamp text of every repository in one raw table."""
    raw = store.stored(feed.table)
    if raw is None:
        return store.spark.createDataFrame([], "stored_repo string, stored_mark string")
    data = F.col("data")
    return raw.groupBy(repository(json_text_at(data, "url")).alias("stored_repo")).agg(
        F.max(json_text_at(data, feed.ts_path)).alias("stored_mark")
    )


def _load_feed(store: RawStore, feed: Feed, pages: DataFrame, marks: DataFrame, run: LoadRun, since: str) -> DataFrame:
    """Append one feed's new items with their repository; returns the counts of every repository."""
    items = parse_items(explode_pages(pages).select("item"), feed).withColumn(
        "repo", repository(json_text_at(F.col("item"), "url"))
    )
    listed = F.coalesce(F.col("is_pull_request"), F.lit(False)) if feed.drops_pull_requests else F.lit(False)
    measured = (
        items.join(marks, F.col("repo").eqNullSafe(F.col("stored_repo")), "left")
        .withColumn("watermark", F.coalesce("stored_mark", F.lit(since)))
        .withColumn("newer", F.coalesce(F.col("item_ts") > F.col("watermark"), F.lit(True)))
        .withColumn("kept", F.col("newer") & ~listed)
    )
    report = materialize(
        measured.groupBy("repo", F.lit(feed.table).alias("table_name"), "watermark").agg(
            F.count(F.lit(1)).alias("items_read"),
            F.count_if("kept").alias("rows_appended"),
            F.count_if(F.col("newer") & ~F.col("kept")).alias("pull_requests_dropped"),
        ),
        "load-report",
    )
    if not report.filter("rows_appended > 0").isEmpty():
        store.append(feed.table, wrap_envelope(measured.filter("kept"), run, ("repo",)), run.day, run.batch_id)
    return report


def load_run(store: RawStore, pages: Mapping[str, DataFrame], run: LoadRun, since: str) -> DataFrame:
    """Load all feeds of all repositories under one batch id and time; one row per repository and table.

    All watermarks are stored before anything is appended. A repository without
    stored timestamps starts at ``since``.
    """
    marks = {feed.name: materialize(watermarks(store, feed), "watermarks") for feed in FEEDS}
    reports = [_load_feed(store, feed, pages[feed.pages], marks[feed.name], run, since) for feed in FEEDS]
    return reduce(DataFrame.unionByName, reports)
