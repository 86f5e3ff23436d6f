"""Keep all published relations current from newly loaded raw rows alone.

The state of a build holds the typed row of every record, the contributors, and
tallies: sums per month or author from which the KPIs follow. A new batch is
reduced to its latest snapshots and matched with the records it replaces. Every
tally then subtracts what the old rows had added and adds what the new ones
do, so a reopened issue no longer counts in the month of its close, and no fact is
read again.

A first build is the update of an empty state. Each state lies in a folder of its own and is never changed, so an
update that stops halfway can be repeated from the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.columns import period_start, utc_instant
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.params import Params
from forgepulse.plans import contributors, docs, facts, kpis, staging
from forgepulse.sources.tables import RAW_TABLES, RawTables
from forgepulse.sources.warehouse import Warehouse

VERSION = ("record_id", "loaded_at", "batch_id")
TYPED = {"raw_commits": staging.typed_commits, "raw_pull_requests": staging.typed_pull_requests, "raw_issues": staging.typed_issues}
PEOPLE = ["author_id", "author_login", "is_bot", "first_contribution_at", "last_contribution_at"]


def _one(condition: F.Column) -> F.Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def _issue_months(issues: DataFrame, p: Params) -> DataFrame:
    return kpis.issue_events(issues).filter("month is not null")


def _merge_months(pulls: DataFrame, p: Params) -> DataFrame:
    return _figures(kpis.eligible_merges(pulls), period_start("month", "merged_at").alias("month"))


def _merge_authors(pulls: DataFrame, p: Params) -> DataFrame:
    merges = kpis.eligible_merges(pulls).filter(F.col("merged_at") >= utc_instant(p.start_date))
    return _figures(merges, period_start("quarter", "merged_at").alias("quarter"), "author_id")


def _author_pulls(pulls: DataFrame, p: Params) -> DataFrame:
    return _figures(pulls.filter(~F.col("is_draft") & ~F.col("is_bot")), "author_id")


def _author_issues(issues: DataFrame, p: Params) -> DataFrame:
    return issues.filter(~F.col("is_bot")).select("author_id", _one(F.col("issue_number").isNotNull()).alias("issues"))


def _figures(pulls: DataFrame, *keys) -> DataFrame:
    """What one pull request adds to the figures of its month or author."""
    hours = F.col("cycle_time_hours")
    return pulls.select(
        *keys, _one(F.col("pr_number").isNotNull()).alias("pulls"), _one(F.col("is_merged")).alias("merged"),
        F.coalesce(hours, F.lit(0)).cast("long").alias("hours"), _one(hours.isNotNull()).alias("timed"),
    )


@dataclass(frozen=True)
class Tally:
    """Sums over the fact of one raw table, grouped by ``keys``. ``events`` gives the rows that are summed."""

    table: str
    keys: tuple[str, ...]
    events: Callable[[DataFrame, Params], DataFrame]

    def total(self, added: DataFrame) -> DataFrame:
        """Sums per key; keys without any rows left are gone."""
        sums = added.groupBy(*self.keys).agg(*(F.sum(c).cast("long").alias(c) for c in added.columns if c not in self.keys))
        return sums.filter(F.col("rows") > 0)

    def signed(self, rows: DataFrame, sign: int, p: Params) -> DataFrame:
        """The events of typed rows, to be added to the sums or taken off them."""
        fact = facts.int_issues(rows) if self.table == "raw_issues" else facts.int_pull_requests(rows)
        events = self.events(fact, p).withColumn("rows", F.lit(1).cast("long"))
        return events.select(*self.keys, *((sign * F.col(c)).cast("long").alias(c) for c in events.columns if c not in self.keys))


TALLIES = {
    "issue_months": Tally("raw_issues", ("month",), _issue_months),
    "author_issues": Tally("raw_issues", ("author_id",), _author_issues),
    "merge_months": Tally("raw_pull_requests", ("month",), _merge_months),
    "merge_authors": Tally("raw_pull_requests", ("quarter", "author_id"), _merge_authors),
    "author_pulls": Tally("raw_pull_requests", ("author_id",), _author_pulls),
}


class BuildState:
    """The stored tables of one state, or an empty state where ``root`` is None."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.root = spark, root

    def table(self, name: str) -> DataFrame | None:
        return None if self.root is None else self.spark.read.parquet(f"{self.root}/{name}")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _changes(before: DataFrame | None, batch: DataFrame, typed) -> DataFrame:
    """The records of a batch that are at least as new as the stored ones: ``new`` and ``old`` typed rows."""
    incoming = typed(latest_snapshot(batch), keep=list(VERSION))
    new = incoming.select("record_id", F.struct(*incoming.columns).alias("new"))
    if before is None:
        return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    replaced = before.join(batch.select("record_id").distinct(), "record_id", "left_semi")
    both = new.join(replaced.select("record_id", F.struct(*incoming.columns).alias("old")), "record_id", "left")

    def version(side: str) -> F.Column:
        return F.struct(f"{side}.loaded_at", f"{side}.batch_id")

    return both.filter(F.col("old").isNull() | (version("new") >= version("old")))


def _pooled(rows: dict[str, DataFrame]) -> DataFrame:
    """The contributions among typed commits and pull requests."""
    return contributors.contributions(rows["raw_commits"], rows["raw_pull_requests"])


def _people(before: DataFrame | None, changes: dict[str, DataFrame], records: dict[str, DataFrame], p: Params) -> DataFrame:
    """Contributors after a batch.

    New contributions are merged into an author's row. Where a contribution was replaced
    by a different one, the author's row is made again from all their records.
    """
    fields = ["author_id", "author_login", "is_bot", "contribution_at"]
    added = _pooled({t: c.select("new.*") for t, c in changes.items()})
    if before is None:
        return contributors.int_contributors(records["raw_commits"], records["raw_pull_requests"], p).select(*PEOPLE)
    when = {"raw_commits": "authored_at", "raw_pull_requests": "created_at"}

    def differs(table: str) -> F.Column:
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("author_id", "author_login", "is_bot", when[table])]
        return F.col("old").isNotNull() & ~reduce(lambda a, b: a & b, same)

    replaced = _pooled({t: changes[t].filter(differs(t)).select("old.*") for t in when}).select("author_id").distinct()
    kept = before.join(replaced, "author_id", "left_anti")
    # the login belongs to the last contribution, so the first one comes without it
    first = kept.select("author_id", F.lit(None).cast("string").alias("author_login"), "is_bot", F.col("first_contribution_at").alias("contribution_at"))
    last = kept.select("author_id", "author_login", "is_bot", F.col("last_contribution_at").alias("contribution_at"))
    merged = _union([first, last, added.join(replaced, "author_id", "left_anti").select(*fields)])
    again = _pooled({t: records[t].join(replaced, "author_id", "left_semi") for t in when}).select(*fields)
    return merged.unionByName(again).groupBy("author_id").agg(
        contributors.latest_login("contribution_at").alias("author_login"), F.max("is_bot").alias("is_bot"),
        F.min("contribution_at").alias("first_contribution_at"), F.max("contribution_at").alias("last_contribution_at"),
    )


def updated(before: BuildState, batch: RawTables, p: Params, root: str) -> BuildState:
    """Write the state that follows from a batch of raw rows below ``root``.

    A batch holds whole load runs; applying one again changes nothing.
    """
    after, changes, records = BuildState(before.spark, root), {}, {}
    for table, rows in batch.by_name().items():
        stored = before.table(table)
        _changes(stored, rows.select(*schemas.RAW_COLUMNS), TYPED[table]).write.parquet(f"{root}/changes/{table}")
        changes[table] = after.table(f"changes/{table}")
        current = changes[table].select("new.*")
        if stored is not None:
            current = stored.join(changes[table].select("record_id"), "record_id", "left_anti").unionByName(current)
        current.write.parquet(f"{root}/{table}")
        records[table] = after.table(table)
    for name, tally in TALLIES.items():
        own = changes[tally.table]
        parts = [tally.signed(own.select("new.*"), 1, p), tally.signed(own.filter("old is not null").select("old.*"), -1, p)]
        if (known := before.table(name)) is not None:
            parts.append(known)
        tally.total(_union(parts)).write.parquet(f"{root}/{name}")
    _people(before.table("people"), changes, records, p).write.parquet(f"{root}/people")
    return after


def publish(state: BuildState, wh: Warehouse, p: Params) -> dict[str, DataFrame]:
    """Publish the twelve relations of a state, with the same content as a full build."""
    published: dict[str, DataFrame] = {}

    def table(name: str, layer: str, frame: DataFrame) -> DataFrame:
        published[name] = wh.publish_table(frame, layer, name, docs.TABLES.get(name), docs.COLUMNS)
        return published[name]

    mean = F.try_divide(F.col("hours").cast("double"), F.col("timed")).alias("avg_cycle_time_hours")
    columns = (staging.COMMIT_COLUMNS, staging.PULL_REQUEST_COLUMNS, staging.ISSUE_COLUMNS)
    for raw, own in zip(RAW_TABLES, columns):
        table(raw.replace("raw_", "stg_github_"), "staging", state.table(raw).select(*own))
    for name, view in (("int_pull_requests", facts.INT_PULL_REQUESTS_VIEW), ("int_issues", facts.INT_ISSUES_VIEW)):
        published[name] = wh.publish_view(view, "intermediate", name, docs.TABLES.get(name))
        table(name.replace("int_", "fact_"), "marts", published[name])
    people = table("dim_contributors", "marts", contributors.with_activity(state.table("people"), p))
    flows = kpis.complete_months(state.table("issue_months"), p).select("month", F.col("opened").alias("opened_count"), F.col("closed").alias("closed_count"))
    table("fact_issues_monthly", "marts", kpis.issue_kpi(flows))
    merges = kpis.complete_months(state.table("merge_months"), p).select("month", F.col("pulls").alias("total_merged_prs"), mean)
    table("fact_pull_requests_monthly", "marts", kpis.merge_kpi(merges))
    quarters = state.table("merge_authors").filter(F.col("quarter") < kpis.current_period("quarter", p))
    table("mart_contributor_concentration", "marts", kpis.concentration_kpi(quarters.select("quarter", "author_id", F.col("pulls").alias("n")), p))
    pulls = state.table("author_pulls").select("author_id", F.col("pulls").alias("total_prs"), F.col("merged").alias("merged_prs"), mean)
    issues = state.table("author_issues").select("author_id", F.col("issues").alias("total_issues_opened"))
    table("mart_contributor_activity", "marts", kpis.activity(people, pulls, issues))
    return published


#: The relations whose figures are compared between states, with their keys.
MEASURED = {
    "fact_issues_monthly": "month", "fact_pull_requests_monthly": "month",
    "mart_contributor_concentration": "quarter", "mart_contributor_activity": "author_id",
}


def measures(published: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the KPIs and marts: name, key_value, measure and value."""
    parts = []
    for name, key in MEASURED.items():
        frame = published[name]
        label = F.col(key) if key == "author_id" else F.date_format(key, "yyyy-MM-dd")
        numbers = [f.name for f in frame.schema.fields if f.dataType.typeName() in ("long", "double", "integer")]
        each = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers))
        parts.append(frame.select(F.lit(name).alias("name"), label.alias("key_value"), F.inline(each)))
    return _union(parts)


def changed_measures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ between two states, with both values."""
    keys = ["name", "key_value", "measure"]
    both = before.withColumnRenamed("value", "old_value").join(after.withColumnRenamed("value", "new_value"), keys, "full")
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*keys, "old_value", "new_value")
