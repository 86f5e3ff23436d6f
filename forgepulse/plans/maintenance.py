"""Operational reports over the raw tables: watermarks, batches, freshness,
duplicates and payload coverage; and duplicate compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.columns import utc_instant, whole_hours
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.sources.ingest import FEEDS, high_watermark, json_text_at


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_watermarks(raw: Mapping[str, DataFrame], since: str) -> DataFrame:
    """Per raw table: the path the loader compares and the watermark it would use."""
    return _union(
        [
            high_watermark(raw[feed.table], feed.ts_path, since).select(
                F.lit(feed.table).alias("table_name"), F.lit(feed.ts_path).alias("json_path"), "watermark"
            )
            for feed in FEEDS
        ]
    )


def _distinct_rows(raw: DataFrame, *further: F.Column) -> DataFrame:
    """Each distinct raw row with its number of copies ``c``; a digest stands for the payload, which stays out of the shuffle."""
    digest = F.sha2("data", 256).alias("digest")
    narrow = raw.select("record_id", "loaded_at", "batch_id", digest, *further)
    return narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("c"))


def batch_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and load run: times, rows, records and exact duplicate rows."""
    parts = []
    for table, df in raw.items():
        copies = _distinct_rows(df)
        per_record = copies.groupBy("batch_id", "record_id").agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("loaded_at").alias("lo"),
            F.max("loaded_at").alias("hi"),
        )
        parts.append(
            per_record.groupBy("batch_id").agg(
                F.min("lo").alias("first_loaded_at"),
                F.max("hi").alias("last_loaded_at"),
                F.sum("rows").cast("bigint").alias("stored_rows"),
                F.count("record_id").alias("distinct_records"),
                (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return _union(parts)


def source_freshness(raw: Mapping[str, DataFrame], now: str, max_age_hours: int) -> DataFrame:
    """Per raw table: last load time, its age in whole hours and a staleness flag."""
    parts = [
        df.agg(F.max("loaded_at").alias("last_loaded_at")).select(F.lit(t).alias("table_name"), "last_loaded_at")
        for t, df in raw.items()
    ]
    age = whole_hours(F.col("last_loaded_at"), utc_instant(now))
    return _union(parts).select(
        "table_name",
        "last_loaded_at",
        age.alias("age_hours"),
        F.coalesce(age > F.lit(max_age_hours), F.lit(True)).alias("is_stale"),
    )


def raw_duplicate_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: exact duplicates, multi-snapshot records, latest ties and late latest rows."""
    parts = []
    for feed in FEEDS:
        df = raw[feed.table]
        ts = json_text_at(F.col("data"), feed.ts_path)
        newest = F.max("loaded_at").over(Window.partitionBy("record_id"))
        per_record = _distinct_rows(df, ts.alias("ts")).withColumn("newest", newest).groupBy("record_id").agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("loaded_at").alias("loads"),
            F.count_distinct(F.when(F.col("loaded_at") == F.col("newest"), F.col("digest"))).alias("top_datas"),
            F.max("ts").alias("max_ts"),
        )
        latest = latest_snapshot(df).select("record_id", ts.alias("latest_ts"))
        per_record = per_record.join(latest, "record_id", "left")
        parts.append(
            per_record.agg(
                F.sum("rows").cast("bigint").alias("stored_rows"),
                F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("loads") > 1).alias("records_with_snapshots"),
                F.count_if(F.col("top_datas") > 1).alias("tied_latest"),
                F.count_if(F.col("latest_ts") < F.col("max_ts")).alias("late_latest"),
            ).select(F.lit(feed.table).alias("table_name"), "*")
        )
    return _union(parts)


# Paths read by each staging model.
STAGING_PATHS = {
    "raw_commits": ["commit.author.date", "author.login", "author.id", "author.type", "sha", "parents"],
    "raw_pull_requests": [
        "created_at", "updated_at", "closed_at", "merged_at", "user.login", "user.id", "user.type",
        "state", "draft", "number", "merge_commit_sha", "commits",
    ],
    "raw_issues": [
        "number", "title", "state", "created_at", "closed_at", "updated_at", "user.login", "user.id",
        "user.type", "comments", "labels",
    ],
}


PAYLOADS = {
    "raw_commits": schemas.COMMIT_PAYLOAD,
    "raw_pull_requests": schemas.PULL_REQUEST_PAYLOAD,
    "raw_issues": schemas.ISSUE_PAYLOAD,
}


def payload_field_coverage(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and staged path: how many latest snapshots lack a value.

    Each latest payload is parsed once with the staging schema; a path is
    missing when it or a level above it is absent or JSON null.
    """
    parts = []
    for table, paths in STAGING_PATHS.items():
        parsed = latest_snapshot(raw[table]).select(F.from_json("data", PAYLOADS[table]).alias("p"))
        counts = parsed.agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count_if(F.col("p." + path).isNull()).alias(f"m{i}") for i, path in enumerate(paths)],
        )
        stacked = F.explode(
            F.array(
                *[F.struct(F.lit(path).alias("json_path"), F.col(f"m{i}").alias("missing")) for i, path in enumerate(paths)]
            )
        ).alias("s")
        parts.append(
            counts.select("records", stacked).select(
                F.lit(table).alias("table_name"),
                "s.json_path",
                "records",
                F.col("s.missing").cast("bigint").alias("missing"),
                F.try_divide(F.col("s.missing").cast("double"), F.col("records")).alias("missing_share"),
            )
        )
    return _union(parts)


# Oracle SQL (DuckDB dialect); {since} and {now} are parameters.
LOAD_WATERMARKS_SQL = " union all ".join(
    f"select '{feed.table}' as table_name, '{feed.ts_path}' as json_path, "
    f"coalesce(max(json_extract_string(data, '$.{feed.ts_path}')), '{{since}}') as watermark from {feed.table}"
    for feed in FEEDS
)

BATCH_AUDIT_SQL = " union all ".join(
    f"""select '{t}' as table_name, batch_id, min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at,
       count(*)::bigint as stored_rows, count(distinct record_id)::bigint as distinct_records,
       (count(*) - count(distinct (record_id, data, loaded_at)))::bigint as duplicate_rows
from {t} group by batch_id"""
    for t in ("raw_commits", "raw_pull_requests", "raw_issues")
)

SOURCE_FRESHNESS_SQL = " union all ".join(
    f"""select '{t}' as table_name, max(loaded_at) as last_loaded_at,
       date_sub('hour', max(loaded_at), timestamptz '{{now}}') as age_hours,
       coalesce(date_sub('hour', max(loaded_at), timestamptz '{{now}}') > {{max_age_hours}}, true) as is_stale
from {t}"""
    for t in ("raw_commits", "raw_pull_requests", "raw_issues")
)

PAYLOAD_FIELD_COVERAGE_SQL = " union all ".join(
    f"""select '{t}' as table_name, '{p}' as json_path, count(*)::bigint as records,
       (count(*) filter (where json_extract_string(data, '$.{p}') is null
                         and coalesce(json_type(data, '$.{p}'), 'NULL') = 'NULL'))::bigint as missing,
       (count(*) filter (where json_extract_string(data, '$.{p}') is null
                         and coalesce(json_type(data, '$.{p}'), 'NULL') = 'NULL'))::double / count(*) as missing_share
from (select * from {t} qualify row_number() over (
        partition by record_id order by loaded_at desc, batch_id desc, data desc) = 1)"""
    for t, paths in STAGING_PATHS.items()
    for p in paths
)

COMPACT_RAW_DUPLICATES_SQL = " union all ".join(
    f"select distinct '{t}' as table_name, record_id, data, loaded_at, batch_id from {t}"
    for t in ("raw_commits", "raw_pull_requests", "raw_issues")
)


def _raw_duplicate_rows_sql(table: str, path: str) -> str:
    latest = (
        f"select record_id, data from {table} qualify row_number() over "
        "(partition by record_id order by loaded_at desc, batch_id desc, data desc) = 1"
    )
    ts = f"'$.{path}'"
    return f"""select '{table}' as table_name,
  (select count(*) from {table})::bigint as stored_rows,
  (select count(*) from (select distinct record_id, data, loaded_at, batch_id from {table}))::bigint as distinct_rows,
  (select count(distinct record_id) from {table})::bigint as records,
  (select count(*) from (select record_id from {table} group by 1 having count(distinct loaded_at) > 1))::bigint
    as records_with_snapshots,
  (select count(*) from (
     select t.record_id from {table} t
     join (select record_id, max(loaded_at) as m from {table} group by 1) x
       on t.record_id = x.record_id and t.loaded_at = x.m
     group by 1 having count(distinct t.data) > 1))::bigint as tied_latest,
  (select count(*) from (
     select l.record_id from ({latest}) l join {table} o on o.record_id = l.record_id
     where json_extract_string(l.data, {ts}) < json_extract_string(o.data, {ts})
     group by 1))::bigint as late_latest"""


RAW_DUPLICATE_ROWS_SQL = " union all ".join(_raw_duplicate_rows_sql(f.table, f.ts_path) for f in FEEDS)
