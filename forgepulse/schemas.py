"""Declared schemas: the raw envelope, landed pages and the JSON payloads.

Payload leaves are parsed as strings and cast afterwards, so a number, a
boolean or a string at a path all come back as their JSON text, exactly as
the staging models read them. Nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Envelope shared by raw_commits, raw_pull_requests and raw_issues.
RAW = T.StructType(
    [
        T.StructField("record_id", S),
        T.StructField("data", S),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", S),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# Where each raw table's payloads hold the time that loads are measured by.
SOURCE_TIMES = {"raw_commits": "commit.committer.date", "raw_pull_requests": "updated_at", "raw_issues": "updated_at"}

# One landed API response per row.
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)

ACCOUNT = T.StructType(
    [T.StructField("login", S), T.StructField("id", S), T.StructField("type", S)]
)

COMMIT_PAYLOAD = T.StructType(
    [
        T.StructField("sha", S),
        T.StructField(
            "commit",
            T.StructType(
                [
                    T.StructField("author", T.StructType([T.StructField("date", S)])),
                    T.StructField("committer", T.StructType([T.StructField("date", S)])),
                ]
            ),
        ),
        T.StructField("author", ACCOUNT),
        T.StructField("parents", T.ArrayType(T.StructType([T.StructField("sha", S)]))),
    ]
)

PULL_REQUEST_PAYLOAD = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("number", S),
        T.StructField("state", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("closed_at", S),
        T.StructField("merged_at", S),
        T.StructField("user", ACCOUNT),
        T.StructField("draft", S),
        T.StructField("merge_commit_sha", S),
        T.StructField("commits", S),
    ]
)

ISSUE_PAYLOAD = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("number", S),
        T.StructField("title", S),
        T.StructField("state", S),
        T.StructField("created_at", S),
        T.StructField("closed_at", S),
        T.StructField("updated_at", S),
        T.StructField("user", ACCOUNT),
        T.StructField("comments", S),
        T.StructField("labels", S),
    ]
)

# Label objects inside an issue's labels subtree.
LABELS = T.ArrayType(T.StructType([T.StructField("name", S)]))

# Feed items as the loader needs them: the id, the watermark timestamp and,
# for the issue feed, whether a pull_request key is present.
COMMIT_ITEM = T.StructType(
    [
        T.StructField("sha", S),
        T.StructField(
            "commit",
            T.StructType(
                [T.StructField("committer", T.StructType([T.StructField("date", S)]))]
            ),
        ),
    ]
)
UPDATED_ITEM = T.StructType([T.StructField("id", S), T.StructField("updated_at", S)])
