"""The stored commit graph: commits as vertices, parent links as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.graph import dag_levels
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.session import materialize


def commit_edges(raw_commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (distinct shas of latest snapshots) and child->parent edges among them.

    When several records share a sha, their parent lists are united. Payloads
    are read once; shas and links are stored.
    """
    parsed = latest_snapshot(raw_commits).select(F.from_json("data", schemas.COMMIT_PAYLOAD).alias("p"))
    parsed = materialize(parsed.select("p.sha", F.col("p.parents.sha").alias("parents")), "commit-parents")
    nodes = parsed.select(F.col("sha").alias("id")).filter(F.col("id").isNotNull()).distinct()
    links = parsed.select(F.col("sha").alias("child"), F.explode("parents").alias("parent"))
    edges = (
        links.filter(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .join(nodes.withColumnRenamed("id", "parent"), "parent", "left_semi")
        .select("child", "parent")
        .distinct()
    )
    return nodes, materialize(edges, "commit-edges")


def commit_generation_numbers(raw_commits: DataFrame, trace=None) -> DataFrame:
    """Generation number of every stored commit: one more than its deepest stored parent."""
    nodes, edges = commit_edges(raw_commits)
    counts = edges.groupBy(F.col("child").alias("id")).agg(F.count(F.lit(1)).alias("parents_in_table"))
    levels = dag_levels(nodes, edges, trace=trace)
    return levels.join(counts, "id", "left").select(
        F.col("id").alias("commit_sha"),
        F.coalesce("parents_in_table", F.lit(0)).cast("int").alias("parents_in_table"),
        F.col("level").cast("bigint").alias("generation"),
    )
