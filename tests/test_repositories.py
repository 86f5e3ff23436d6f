"""Several repositories in one load and one build: each gets what it would get alone."""

import datetime as dt
import json

from pyspark.sql import functions as F

from forgepulse import jobs
from forgepulse.params import DEFAULT
from forgepulse.plans import repositories
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse

AT = dt.datetime(2024, 5, 1, 2)


def test_one_repository_gets_the_figures_of_a_plain_load(spark, data_root):
    folder = f"{data_root}/odd"
    plain = {tuple(r) for r in jobs.load_run(spark, folder).collect()}
    apart = jobs.multi_repo_load(spark, folder)
    assert apart.columns[0] == "repo" and {tuple(r)[1:] for r in apart.collect()} == plain


def _item(number, updated, repo, **extra):
    """A made-up feed item; without a repository it has no url."""
    url = {"url": f"https://api.example.org/repos/{repo}/issues/{number}"} if repo else {}
    return json.dumps({"id": number, "updated_at": updated, **url, **extra})


def test_kpis_of_a_repository_do_not_depend_on_others(spark, data_root):
    raw = RawTables.load(spark, f"{data_root}/sf0.01")
    fork = F.regexp_replace("data", "/repos/[^/]+/", "/repos/forks/")
    nameless = F.regexp_replace("data", "/repos/", "/none/")

    def with_others(rows):  # the same records in a fork, and half of them without a repository
        half = rows.filter(F.crc32("record_id") % 2 == 0)
        return rows.unionByName(rows.withColumn("data", fork)).unionByName(half.withColumn("data", nameless))

    pooled = RawTables(*map(with_others, (raw.commits, raw.pull_requests, raw.issues)))
    models = repositories.build(pooled, Warehouse.fresh(spark, "pooled_"), DEFAULT)
    got = {}
    for repo, *row in repositories.kpi_rows(models).collect():
        got.setdefault(repo, set()).add(tuple(row))
    alone = {tuple(r)[1:] for r in jobs.multi_repo_kpis(spark, f"{data_root}/sf0.01").collect()}
    assert len(got) == 3 and None in got
    assert all(rows == alone for repo, rows in got.items() if repo)
    activity = models["mart_contributor_activity"].filter("repo is null")
    assert activity.agg(F.sum("total_prs")).first()[0] > 0

    month = jobs.fact_issues_monthly(spark, f"{data_root}/sf0.01").collect()
    plain = {(r["month"], r["closed_to_opened_ratio"], r["ratio_mom_change"]) for r in month}
    assert {row[1:] for row in alone if row[0] == "closed_to_opened_ratio"} == plain
