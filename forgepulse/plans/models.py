"""The models of one build: every relation is published by the function that names it.

A function calls those of its inputs, so asking for one relation publishes what
it needs and nothing else; within a build each relation is published once.
Staging relations are stored as tables so their JSON is parsed once and every
consumer reads typed columns; the two intermediate relations are views over
them; facts and marts are tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from forgepulse.params import Params
from forgepulse.plans import contributors, docs, facts, kpis, staging
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse


@dataclass
class Published:
    name: str
    kind: str
    layer: str
    frame: DataFrame


class ModelBuild:
    """Publishes models on demand, each at most once per build."""

    def __init__(self, raw: RawTables, wh: Warehouse, p: Params):
        self.raw, self.wh, self.p = raw, wh, p
        self.published: dict[str, Published] = {}

    def _table(self, name: str, layer: str, make) -> DataFrame:
        if name not in self.published:
            frame = self.wh.publish_table(make(), layer, name, docs.TABLES.get(name), docs.COLUMNS)
            self.published[name] = Published(name, "table", layer, frame)
        return self.published[name].frame

    def _view(self, name: str, sql: str) -> DataFrame:
        if name not in self.published:
            frame = self.wh.publish_view(sql, "intermediate", name, docs.TABLES.get(name))
            self.published[name] = Published(name, "view", "intermediate", frame)
        return self.published[name].frame

    # staging
    def stg_github_commits(self) -> DataFrame:
        return self._table("stg_github_commits", "staging", lambda: staging.stg_github_commits(self.raw.commits))

    def stg_github_pull_requests(self) -> DataFrame:
        return self._table(
            "stg_github_pull_requests", "staging", lambda: staging.stg_github_pull_requests(self.raw.pull_requests)
        )

    def stg_github_issues(self) -> DataFrame:
        return self._table("stg_github_issues", "staging", lambda: staging.stg_github_issues(self.raw.issues))

    # intermediate views
    def int_pull_requests(self) -> DataFrame:
        self.stg_github_pull_requests()
        return self._view("int_pull_requests", facts.INT_PULL_REQUESTS_VIEW)

    def int_issues(self) -> DataFrame:
        self.stg_github_issues()
        return self._view("int_issues", facts.INT_ISSUES_VIEW)

    # marts
    def dim_contributors(self) -> DataFrame:
        return self._table(
            "dim_contributors", "marts",
            lambda: contributors.dim_contributors(self.stg_github_commits(), self.stg_github_pull_requests(), self.p),
        )

    def fact_pull_requests(self) -> DataFrame:
        return self._table("fact_pull_requests", "marts", lambda: self.int_pull_requests())

    def fact_issues(self) -> DataFrame:
        return self._table("fact_issues", "marts", lambda: self.int_issues())

    def fact_issues_monthly(self) -> DataFrame:
        return self._table(
            "fact_issues_monthly", "marts", lambda: kpis.fact_issues_monthly(self.fact_issues(), self.p)
        )

    def fact_pull_requests_monthly(self) -> DataFrame:
        return self._table(
            "fact_pull_requests_monthly", "marts",
            lambda: kpis.fact_pull_requests_monthly(self.fact_pull_requests(), self.p),
        )

    def mart_contributor_concentration(self) -> DataFrame:
        return self._table(
            "mart_contributor_concentration", "marts",
            lambda: kpis.mart_contributor_concentration(self.fact_pull_requests(), self.p),
        )

    def mart_contributor_activity(self) -> DataFrame:
        return self._table(
            "mart_contributor_activity", "marts",
            lambda: kpis.mart_contributor_activity(
                self.dim_contributors(), self.fact_pull_requests(), self.fact_issues()
            ),
        )

    def build_all(self) -> list[Published]:
        """Publish all twelve relations."""
        self.fact_issues_monthly()
        self.fact_pull_requests_monthly()
        self.mart_contributor_concentration()
        self.mart_contributor_activity()
        return list(self.published.values())
