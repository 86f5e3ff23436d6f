"""Build entry points: the published-relation summary and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUMMARY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def build_summary(models) -> DataFrame:
    """One row per published relation: name, table or view, layer and rows.

    Each count is a separate small action on a stored relation; only the
    twelve numbers reach the driver.
    """
    rows = [(p.name, p.kind, p.layer, p.frame.count()) for p in models.build_all()]
    return models.wh.spark.createDataFrame(rows, SUMMARY)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run any SQL over the published tables and views; returns a lazy DataFrame."""
    return spark.sql(text)
