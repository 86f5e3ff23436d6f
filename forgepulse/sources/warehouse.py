"""Publishing results: layered namespaces of tables and views.

Each layer (raw, staging, intermediate, marts) is a database in the session
catalog. Tables are fully rebuilt Parquet tables at an explicit location
below the warehouse root; views are SQL over published tables. Descriptions
are stored as table and column comments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import new_run_dir


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A root folder plus one catalog namespace per layer."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @staticmethod
    def fresh(spark: SparkSession, prefix: str = "") -> "Warehouse":
        """A new warehouse below the session's shared folder."""
        return Warehouse(spark, new_run_dir(spark, "warehouse"), prefix)

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_namespace(self, layer: str) -> str:
        ns = self.namespace(layer)
        if not self.spark.catalog.databaseExists(ns):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION {_quote(self.root + '/' + layer)}")
        return ns

    def publish_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        description: str | None = None,
        columns: Mapping[str, str] | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Overwrite ``layer.name`` with df and return the stored table."""
        ns = self.ensure_namespace(layer)
        for col, text in (columns or {}).items():
            if col in df.columns:
                df = df.withMetadata(col, {"comment": text})
        writer = df.write.mode("overwrite").format("parquet").option("path", self.location(layer, name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{ns}.{name}")
        if description:
            self.spark.sql(f"COMMENT ON TABLE {ns}.{name} IS {_quote(description)}")
        return self.spark.table(f"{ns}.{name}")

    def publish_view(self, sql: str, layer: str, name: str, description: str | None = None) -> DataFrame:
        """Create or replace ``layer.name`` as a view; ``{staging}`` etc. expand to namespaces."""
        ns = self.ensure_namespace(layer)
        body = sql.format(**{lay: self.namespace(lay) for lay in ("raw", "staging", "intermediate", "marts")})
        comment = f" COMMENT {_quote(description)}" if description else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {ns}.{name}{comment} AS {body}")
        return self.spark.table(f"{ns}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace(layer)}.{name}")
