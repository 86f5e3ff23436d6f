"""Loader entry points: one load run over all three feeds, and its restart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse import schemas
from forgepulse.sources.ingest import FEEDS, IngestResult, LoadRun, ingest
from forgepulse.sources.rawstore import RawStore
from forgepulse.sources.tables import RAW_TABLES

REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("watermark", T.StringType()),
        T.StructField("items_read", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("pull_requests_dropped", T.LongType()),
    ]
)


def load_run(store: RawStore, pages: Mapping[str, DataFrame], run: LoadRun, since: str) -> list[IngestResult]:
    """Load commits, then pull requests, then issues under one batch id and time.

    ``pages`` maps page-table names (commit_pages, ...) to landed pages. The
    three appends are independent: there is no transaction across tables.
    """
    return [ingest(store, feed, pages[feed.pages], run, since) for feed in FEEDS]


def run_report(store: RawStore, results: list[IngestResult]) -> DataFrame:
    """One row per raw table: watermark used and counts of the run."""
    rows = [(r.table, r.watermark, r.items_read, r.rows_appended, r.pull_requests_dropped) for r in results]
    return store.spark.createDataFrame(rows, REPORT)


def interrupted_batch(store: RawStore) -> str | None:
    """batch_id of the latest stored row across the raw tables (ties: greatest batch_id)."""
    parts = [store.stored(t) for t in RAW_TABLES]
    parts = [p.select("loaded_at", "batch_id") for p in parts if p is not None]
    if not parts:
        return None
    pooled = parts[0]
    for p in parts[1:]:
        pooled = pooled.unionByName(p)
    top = pooled.agg(F.max(F.struct("loaded_at", "batch_id")).alias("m")).first()["m"]
    return None if top is None else top["batch_id"]


def resume_interrupted_load(
    store: RawStore, pages: Mapping[str, DataFrame], run: LoadRun, since: str
) -> tuple[str | None, list[IngestResult]]:
    """Remove the latest run's rows from all raw tables, then load again.

    Watermarks are recomputed on the tables after the removal, so the new
    run picks up everything the interrupted one had stored.
    """
    stopped = interrupted_batch(store)
    if stopped is not None:
        for table in RAW_TABLES:
            store.remove_batch(table, stopped)
    return stopped, load_run(store, pages, run, since)


def raw_content(store: RawStore) -> DataFrame:
    """All stored rows of the three raw tables, labelled with their table."""
    out = None
    for table in RAW_TABLES:
        part = store.stored(table)
        if part is None:
            continue
        part = part.select(F.lit(table).alias("table_name"), *schemas.RAW_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
