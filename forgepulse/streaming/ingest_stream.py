"""Continuous commit ingest from landed page files.

A table of landed pages is read as a stream, whether it is one file or a folder
of files. The stream's watermark and name are fixed when it first starts and
kept beside its checkpoint, so a restart goes on with the same ones although
its own appends have moved the stored watermark. Every micro-batch is one write
of the raw store, named for the stream and the epoch: a replayed epoch finds
its write completed and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.session import path_exists
from forgepulse.sources.ingest import Feed, LoadRun, newer_than, parse_items, wrap_envelope
from forgepulse.sources.pages import explode_pages
from forgepulse.sources.rawstore import RawStore
from forgepulse.sources.tables import stream_table

START = "watermark string, stream string"


def _started(spark: SparkSession, store: RawStore, feed: Feed, since: str, checkpoint: str) -> tuple[str, str]:
    """The stream's watermark and name, as they were when it first started."""
    path = f"{checkpoint}-start"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        first = [(store.watermark(feed.table, since), uuid.uuid4().hex)]
        spark.createDataFrame(first, START).coalesce(1).write.mode("append").parquet(path)
    return tuple(spark.read.schema(START).parquet(path).first())


def stream_ingest(
    spark: SparkSession, store: RawStore, feed: Feed, pages: str, run: LoadRun, since: str, checkpoint: str, files_per_trigger: int = 1
):
    """Start the continuous ingest of one feed from the page table at ``pages``; returns the StreamingQuery.

    The stream processes what is available and stops (``availableNow``);
    restarted with the same ``checkpoint``, it continues where it stopped.
    """
    watermark, stream = _started(spark, store, feed, since, checkpoint)
    landed = stream_table(spark, pages, schemas.PAGES, files_per_trigger)
    items = newer_than(parse_items(explode_pages(landed).select("item"), feed), watermark)
    if feed.drops_pull_requests:
        items = items.filter(~F.coalesce(F.col("is_pull_request"), F.lit(False)))

    def append(rows: DataFrame, epoch: int) -> None:
        store.append(feed.table, rows, run.day, f"{stream}-{epoch}")

    writer = wrap_envelope(items, run).writeStream.foreachBatch(append)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
