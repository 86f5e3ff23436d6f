"""Incremental builds equal full builds, and KPI functions called from SQL equal the models."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.params import DEFAULT
from forgepulse.plans import incremental
from forgepulse.plans.models import ModelBuild
from forgepulse.session import materialize, new_run_dir
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse
from tests.compare import normalize


def rows(frame, columns=None):
    return normalize([tuple(r) for r in frame.select(*(columns or frame.columns)).collect()])


def full(spark, raw):
    build = ModelBuild(raw, Warehouse.fresh(spark), DEFAULT)
    build.build_all()
    return {name: rows(p.frame, sorted(p.frame.columns)) for name, p in build.published.items()}


def split(raw, *cutoffs):
    """The raw tables cut into loads at some times."""
    edges = [None, *cutoffs, None]
    for low, high in zip(edges, edges[1:]):
        yield RawTables(*(
            t.filter((F.col("loaded_at") >= F.to_timestamp(F.lit(low or "1970-01-01"))) & (F.col("loaded_at") < F.to_timestamp(F.lit(high or "2999-01-01"))))
            for t in raw.by_name().values()
        ))


def test_updates_equal_a_full_build(spark, data_root):
    raw = RawTables.load(spark, f"{data_root}/odd")
    root, state = new_run_dir(spark, "incremental"), incremental.BuildState(spark)
    loads = list(split(raw, "2025-01-01", "2026-06-01"))
    for i, load in enumerate([*loads, loads[-1]]):  # the last load is applied twice
        state = incremental.updated(state, load, DEFAULT, f"{root}/{i}")
    want = full(spark, raw)
    got = incremental.publish(state, Warehouse.fresh(spark), DEFAULT)
    assert got.keys() == want.keys()
    for name, frame in got.items():
        assert rows(frame, sorted(frame.columns)) == want[name], name


def test_changed_figures_of_a_reopened_issue(spark):
    def issue(state, closed, loaded):  # a made-up issue
        data = {"id": 1, "number": 7, "state": state, "created_at": "2026-03-02T00:00:00Z", "closed_at": closed, "user": {"id": 5, "login": "ann", "type": "User"}}
        return ("1", json.dumps(data), dt.datetime.fromisoformat(loaded), loaded)

    def tables(*issues):
        return RawTables(*(spark.createDataFrame(r, schemas.RAW) for r in ([], [], issues)))

    root, state, figures = new_run_dir(spark, "incremental"), incremental.BuildState(spark), []
    for i, load in enumerate((tables(issue("closed", "2026-04-05T00:00:00Z", "2026-04-06")), tables(issue("open", None, "2026-05-01")))):
        state = incremental.updated(state, load, DEFAULT, f"{root}/{i}")
        figures.append(materialize(incremental.measures(incremental.publish(state, Warehouse.fresh(spark), DEFAULT)), "measures"))
    found = {(r["key_value"], r["measure"]): (r["old_value"], r["new_value"]) for r in incremental.changed_measures(*figures).collect()}
    assert found == {("2026-04-01", "opened_count"): (0, None), ("2026-04-01", "closed_count"): (1, None)}
