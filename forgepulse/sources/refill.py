"""Refill load days that a raw table has lost from pages that are still landed.

A normal load passes over them, because its watermark lies beyond them. Here every
landed item is measured against the stored snapshots of its own record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import utc_instant
from forgepulse.sources.ingest import Feed, LoadRun, drop_pull_requests, json_text_at, parse_items, wrap_envelope
from forgepulse.sources.pages import explode_pages
from forgepulse.sources.rawstore import RawStore


def missing_items(stored: DataFrame, pages: DataFrame, feed: Feed) -> DataFrame:
    """Landed items that are newer than all stored snapshots of their record, the newest of each record.

    Of equally new ones the first landed stays. A missing timestamp is older than any other.
    """
    items = parse_items(explode_pages(pages), feed, ("page_id", "position")).filter("item_id is not null")
    if feed.drops_pull_requests:
        items = drop_pull_requests(items)
    newest = Window.partitionBy("item_id").orderBy(F.col("item_ts").desc_nulls_last(), "page_id", "position")
    items = items.withColumn("place", F.row_number().over(newest)).filter("place = 1")
    known = stored.join(items.select(F.col("item_id").alias("record_id")), "record_id", "left_semi")
    marks = known.groupBy("record_id").agg(F.max(json_text_at(F.col("data"), feed.ts_path)).alias("mark"))
    both = items.join(marks, F.col("item_id") == F.col("record_id"), "left")
    newer = F.col("item_ts").isNotNull() & (F.col("mark").isNull() | (F.col("item_ts") > F.col("mark")))
    return both.filter(F.col("record_id").isNull() | newer)


def refill(store: RawStore, feed: Feed, pages: DataFrame, run: LoadRun, lost_from: str, lost_until: str) -> None:
    """Append what was lost between two load times. Rows still stored there don't count."""
    lost = (F.col("loaded_at") >= utc_instant(lost_from)) & (F.col("loaded_at") < utc_instant(lost_until))
    found = missing_items(store.stored(feed.table).filter(~lost), pages, feed)
    store.append(feed.table, wrap_envelope(found, run), run.day, run.batch_id)
