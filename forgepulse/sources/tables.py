"""Scans of the raw snapshot tables and the landed page tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.session import is_folder

RAW_TABLES = ("raw_commits", "raw_pull_requests", "raw_issues")
PAGE_TABLES = ("commit_pages", "pull_request_pages", "issue_pages")


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_raw(spark: SparkSession, location: str) -> DataFrame:
    """The four envelope columns of one raw table, with the declared schema.

    A day-partitioned table written by the loader carries an extra
    ``load_date`` column; it is left out here but still prunes partitions
    when a caller filters on it before the projection.
    """
    return spark.read.schema(schemas.RAW).parquet(location).select(*schemas.RAW_COLUMNS)


def scan_pages(spark: SparkSession, location: str) -> DataFrame:
    """One landed page table: page_id, page_no, fetched_at, body."""
    return spark.read.schema(schemas.PAGES).parquet(location)


def stream_table(spark: SparkSession, location: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A table as a stream of its files, whether it is a folder of part files or one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, location):
        return reader.parquet(location)
    folder, _, name = location.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


@dataclass
class RawTables:
    """The three raw snapshot tables of one project."""

    commits: DataFrame
    pull_requests: DataFrame
    issues: DataFrame

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "RawTables":
        return RawTables(
            scan_raw(spark, table_path(folder, "raw_commits")),
            scan_raw(spark, table_path(folder, "raw_pull_requests")),
            scan_raw(spark, table_path(folder, "raw_issues")),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_commits": self.commits,
            "raw_pull_requests": self.pull_requests,
            "raw_issues": self.issues,
        }
