"""Continuously maintained staging state and daily commit counts.

Raw snapshot rows arrive as a stream in any order. Of every record the
snapshot that orders last stays (see ``plans.upsert``), so a late older
snapshot never wins.

An epoch only adds its typed rows to those that wait beside the state. They are
merged into it once they outnumber its rows several times, and whenever the
state is read. So every row is written a few times in all, however many epochs
a stream is cut into.

The state is a table partitioned into hash buckets of record_id. A merge
reads only the buckets that the waiting rows touch, writes them into a folder
of its own and repoints just those partitions. A replayed epoch, or a merge
that was cut off, merges the same rows again, which changes nothing, so the
result is exactly-once. Daily counts are an aggregate of the state.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.plans import upsert
from forgepulse.sources.tables import stream_table
from forgepulse.sources.warehouse import Warehouse, _quote

BUCKET, PART = "_bucket", "_part"


def bucket_of(record_id: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(record_id)), F.lit(buckets)).cast("int")


def buckets_for(raw: DataFrame, rows_per_bucket: int = 1_000_000, least: int = 16) -> int:
    """How many buckets a state needs so that one bucket stays small enough for a task."""
    return max(least, -(-raw.count() // rows_per_bucket))


class StateTable:
    """A published table of the latest row of every record, and the rows that wait to be merged into it."""

    #: Waiting rows for each row of the state at which they are merged.
    WAITING = 4

    def __init__(self, wh: Warehouse, layer: str, name: str, buckets: int = 16):
        self.wh, self.layer, self.name, self.buckets = wh, layer, name, buckets
        # Entries of different warehouses stand side by side in one catalog.
        self.q = f"{wh.namespace(layer)}.{name}_{wh.root.rpartition('-')[2]}"
        self.waiting = f"{self.q}_waiting"
        # The state can be read while a stream adds to it.
        self.lock = threading.RLock()

    def _stored(self, table: str) -> DataFrame | None:
        if not self.wh.spark.catalog.tableExists(table):
            return None
        self.wh.spark.catalog.refreshTable(table)
        return self.wh.spark.table(table)

    def _write(self, df: DataFrame, table: str, key: str, parts: list | None = None) -> None:
        """Write df into a new folder, and point the table's partitions at it: those given, or one for the whole folder."""
        spark = self.wh.spark
        # Epoch numbers restart with every new stream, so they name no folder.
        folder = uuid.uuid4().hex
        place = f"{self.wh.location(self.layer, self.name)}/{folder}"
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(key) if parts else writer).parquet(place)
        self.wh.ensure_namespace(self.layer)
        if not spark.catalog.tableExists(table):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != key)
            root = f"{self.wh.location(self.layer, self.name)}/root-{table.rpartition('.')[2]}"
            spark.sql(
                f"CREATE TABLE {table} ({cols}, {key} {'INT' if parts else 'STRING'}) USING parquet "
                f"PARTITIONED BY ({key}) LOCATION {_quote(root)}"
            )
        for value, path in [(b, f"{place}/{key}={b}") for b in parts] if parts else [(_quote(folder), place)]:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({key} = {value}) LOCATION {_quote(path)}")
            spark.sql(f"ALTER TABLE {table} PARTITION ({key} = {value}) SET LOCATION {_quote(path)}")

    def add(self, rows: DataFrame) -> None:
        """Let the typed snapshots of one epoch wait, and merge all that wait if they are many."""
        with self.lock:
            self._write(rows, self.waiting, PART)
            state = self._stored(self.q)
            if self._stored(self.waiting).count() >= self.WAITING * (0 if state is None else state.count()):
                self.merge()

    def merge(self) -> None:
        """Merge the waiting rows into the buckets of the state that they touch."""
        with self.lock:
            waiting = self._stored(self.waiting)
            if waiting is None:
                return
            # at most ``buckets`` small numbers
            touched = [r[0] for r in waiting.select(bucket_of("record_id", self.buckets)).distinct().collect()]
            if touched:
                state = self._stored(self.q)
                prior = None if state is None else state.filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
                merged = upsert.merge_snapshots(waiting.drop(PART), prior)
                merged = merged.withColumn(BUCKET, bucket_of("record_id", self.buckets))
                self._write(merged, self.q, BUCKET, touched)
            self.wh.spark.sql(f"DROP TABLE {self.waiting}")

    def current(self, empty: DataFrame | None = None) -> DataFrame | None:
        """All rows of the state, or ``empty`` when nothing was added yet."""
        self.merge()
        state = self._stored(self.q)
        return empty if state is None else state.drop(BUCKET)


class LatestStateSink:
    """foreachBatch sink adding raw snapshots to the per-record state."""

    def __init__(self, state: StateTable, typed):
        self.state, self.typed = state, typed

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.state.add(upsert.typed_snapshots(batch.select(*schemas.RAW_COLUMNS), self.typed))


def daily_commit_counts(commits: DataFrame) -> DataFrame:
    """Commits per UTC day of authoring and author, of a state table's rows.

    Counts are taken from the state itself, so the two always agree, whatever
    was replayed or came late.
    """
    dated = commits.filter(F.col("authored_at").isNotNull())
    return dated.groupBy(F.to_date("authored_at").alias("day"), "author_id").agg(F.count(F.lit(1)).alias("commits"))


def stream_latest(
    spark: SparkSession,
    location: str,
    state: StateTable,
    typed,
    checkpoint: str,
    files_per_trigger: int = 1,
):
    """Start the stream keeping ``state`` current with the raw table at ``location``."""
    return (
        stream_table(spark, location, schemas.RAW, files_per_trigger)
        .writeStream.foreachBatch(LatestStateSink(state, typed))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Oracle SQL (DuckDB dialect) for the daily counts once every row has arrived.
def daily_commit_counts_sql(stg_commits_sql: str) -> str:
    return f"""
select cast(authored_at as date) as day, author_id, count(*)::bigint as commits
from ({stg_commits_sql}) where authored_at is not null group by 1, 2
"""
