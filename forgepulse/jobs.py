"""Runnable jobs: one function per report or maintenance task.

Every job takes a SparkSession and the folder holding the project's tables
(``raw_commits.parquet``, ``commit_pages.parquet`` and so on) and returns a
DataFrame. Jobs that publish relations write them below the session's shared
folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.params import DEFAULT
from forgepulse.functions.columns import utc_instant
from forgepulse.operators import graph
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.plans import (
    analytics,
    commit_graph,
    contributors,
    facts,
    gate,
    history,
    incremental,
    kpis,
    learn,
    maintenance,
    quality,
    repositories,
    sql_functions,
    staging,
    trends,
)
from forgepulse.plans.build import build_summary, run_sql
from forgepulse.plans.models import ModelBuild
from forgepulse.session import materialize, new_run_dir, use_utc
from forgepulse.streaming import ingest_stream, state_stream
from forgepulse.sources import ingest as ingest_mod
from forgepulse.sources import loader, payloads, quarantine, repository_loader
from forgepulse.sources.refill import refill
from forgepulse.sources.ingest import COMMITS, FEEDS, ISSUES, PULL_REQUESTS, LoadRun, ingest, read_watermark
from forgepulse.sources.loader import raw_content, run_report
from forgepulse.sources.pages import explode_pages
from forgepulse.sources.rawstore import RawStore
from forgepulse.sources.tables import PAGE_TABLES, RAW_TABLES, RawTables, scan_pages, scan_raw, table_path
from forgepulse.sources.warehouse import Warehouse


def _models(spark: SparkSession, folder: str) -> ModelBuild:
    use_utc(spark)
    return ModelBuild(RawTables.load(spark, folder), Warehouse.fresh(spark), DEFAULT)


def stg_github_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed snapshot of every commit, published as a staging table."""
    return _models(spark, folder).stg_github_commits()


def stg_github_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed snapshot of every pull request, published as a staging table."""
    return _models(spark, folder).stg_github_pull_requests()


def stg_github_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed snapshot of every issue, published as a staging table."""
    return _models(spark, folder).stg_github_issues()


def fact_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pull request fact with merge flag and cycle hours (view and table)."""
    return _models(spark, folder).fact_pull_requests()


def fact_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue fact with closed flag and resolution hours (view and table)."""
    return _models(spark, folder).fact_issues()


def dim_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Contributor dimension from commits and pull requests."""
    return _models(spark, folder).dim_contributors()


def fact_issues_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 1: issue opens, closes and their ratio per complete month."""
    return _models(spark, folder).fact_issues_monthly()


def fact_pull_requests_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 2: merged human pull requests and mean cycle time per complete month."""
    return _models(spark, folder).fact_pull_requests_monthly()


def mart_contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 3: bus factor per complete quarter."""
    return _models(spark, folder).mart_contributor_concentration()


def mart_contributor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of each active human contributor, busiest first."""
    return _models(spark, folder).mart_contributor_activity().orderBy(F.col("total_prs").desc(), "author_id")


# ---------------------------------------------------------------- loading
#
# Loader jobs read the given raw tables where they lie and append below the
# shared folder, under a fixed run identity, so a rerun gives the same rows.

SCHEDULED_RUN = LoadRun("7d1f0c52-3a9e-4b61-9f0d-2c5e8a4b1e07", "2026-07-17T02:00:00Z")
RESTART_RUN = LoadRun("0b6e2f3a-91c4-4d7e-8a55-6f1e0c9d2b44", "2026-07-17T03:00:00Z")


def _raw_store(spark: SparkSession, folder: str) -> RawStore:
    use_utc(spark)
    return RawStore.fresh(spark, {name: table_path(folder, name) for name in RAW_TABLES})


def _pages(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: scan_pages(spark, table_path(folder, name)) for name in PAGE_TABLES}


def _ingest_job(spark: SparkSession, folder: str, feed) -> DataFrame:
    store = _raw_store(spark, folder)
    pages = scan_pages(spark, table_path(folder, feed.pages))
    ingest(store, feed, pages, SCHEDULED_RUN, DEFAULT.since)
    return store.written(feed.table, SCHEDULED_RUN.day)


def ingest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed commits newer than the stored watermark; returns the appended rows."""
    return _ingest_job(spark, folder, COMMITS)


def ingest_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed pull request snapshots newer than the watermark; returns the appended rows."""
    return _ingest_job(spark, folder, PULL_REQUESTS)


def ingest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed issues newer than the watermark, pull requests dropped; returns the appended rows."""
    return _ingest_job(spark, folder, ISSUES)


def load_run(spark: SparkSession, folder: str) -> DataFrame:
    """One load run over all three feeds; returns the per-table report."""
    store = _raw_store(spark, folder)
    return run_report(store, loader.load_run(store, _pages(spark, folder), SCHEDULED_RUN, DEFAULT.since))


def multi_repo_load(spark: SparkSession, folder: str) -> DataFrame:
    """One load run in which every repository has its own watermark; returns the report per repository and table."""
    store = _raw_store(spark, folder)
    return repository_loader.load_run(store, _pages(spark, folder), SCHEDULED_RUN, DEFAULT.since)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the latest (interrupted) run and load again; returns the final raw content."""
    store = _raw_store(spark, folder)
    loader.resume_interrupted_load(store, _pages(spark, folder), RESTART_RUN, DEFAULT.since)
    return raw_content(store)


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """One load run that sets malformed pages and items aside; one row per landed page with what became of it."""
    return quarantine.load_run(_raw_store(spark, folder), _pages(spark, folder), SCHEDULED_RUN, DEFAULT.since)


LOST_FROM, LOST_UNTIL = "2026-07-05T00:00:00Z", "2026-07-12T00:00:00Z"


def refill_lost_days(spark: SparkSession, folder: str) -> DataFrame:
    """Refill a lost week of loads from the landed pages; returns the appended rows of all raw tables."""
    store, pages = _raw_store(spark, folder), _pages(spark, folder)
    parts = []
    for feed in FEEDS:
        refill(store, feed, pages[feed.pages], SCHEDULED_RUN, LOST_FROM, LOST_UNTIL)
        parts.append(store.written(feed.table, SCHEDULED_RUN.day).select(F.lit(feed.table).alias("table_name"), *schemas.RAW_COLUMNS))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def page_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every landed page, for all three feeds."""
    parts = [
        explode_pages(scan_pages(spark, table_path(folder, feed.pages))).select(
            F.lit(feed.name).alias("feed"), "page_id", "page_no", F.col("position").cast("int").alias("position"), "item"
        )
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark each raw table gives the next load."""
    return maintenance.load_watermarks(RawTables.load(spark, folder).by_name(), DEFAULT.since)


def issue_feed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Issue-feed items past the watermark, split into issues and pull requests."""
    raw = scan_raw(spark, table_path(folder, "raw_issues"))
    watermark = read_watermark(raw, ISSUES.ts_path, DEFAULT.since)
    return ingest_mod.issue_feed_split(scan_pages(spark, table_path(folder, "issue_pages")), watermark)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, records and exact duplicates per raw table and load run."""
    use_utc(spark)
    return maintenance.batch_audit(RawTables.load(spark, folder).by_name())


FRESHNESS_NOW = "2026-07-16T12:00:00Z"


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each raw table's latest load against the reporting time."""
    use_utc(spark)
    return maintenance.source_freshness(RawTables.load(spark, folder).by_name(), FRESHNESS_NOW, 24)


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates and unresolved latest-snapshot ties per raw table."""
    return maintenance.raw_duplicate_rows(RawTables.load(spark, folder).by_name())


def payload_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each staged JSON path is missing in the latest snapshots."""
    return maintenance.payload_field_coverage(RawTables.load(spark, folder).by_name())


def compact_raw_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each raw table without exact duplicate rows; returns the compacted content."""
    store, root = _raw_store(spark, folder), new_run_dir(spark, "raw-compacted")
    return raw_content(RawStore.fresh(spark, {table: store.compacted(table, root) for table in RAW_TABLES}))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and type in the raw payloads, with when it was seen: API changes before they become nulls."""
    use_utc(spark)
    return payloads.payload_schema_drift(RawTables.load(spark, folder).by_name())


ERASED_ACCOUNT = "31000000"


def erase_account(spark: SparkSession, folder: str) -> DataFrame:
    """Erase one person's account data from all raw tables and rebuild the models; returns the raw content.

    The tables are written anew and readers change over to them, so a failed run loses nothing.
    """
    store, root = _raw_store(spark, folder), new_run_dir(spark, "raw-erased")
    for table in RAW_TABLES:
        payloads.erase_account(store.stored(table), ERASED_ACCOUNT).write.parquet(f"{root}/{table}")
    erased = RawStore.fresh(spark, {table: f"{root}/{table}" for table in RAW_TABLES})
    ModelBuild(_stored_tables(erased), Warehouse.fresh(spark), DEFAULT).build_all()
    return raw_content(erased)


def _stored_tables(store: RawStore) -> RawTables:
    return RawTables(*(store.stored(table) for table in RAW_TABLES))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run: load pages, rebuild all models, run the checks; one row per relation."""
    store = _raw_store(spark, folder)
    loader.load_run(store, _pages(spark, folder), SCHEDULED_RUN, DEFAULT.since)
    models = ModelBuild(_stored_tables(store), Warehouse.fresh(spark), DEFAULT.with_(as_of=SCHEDULED_RUN.loaded_at))
    built = build_summary(models).select("name", "layer", "row_count")
    raw = models.raw.by_name()
    stored = spark.createDataFrame([(name, "raw", rows.count()) for name, rows in raw.items()], built.schema)
    report = quality.quality_report({name: pub.frame for name, pub in models.published.items()} | raw)
    failed = report.groupBy(F.col("table_name").alias("name")).agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    return stored.unionByName(built).join(failed, "name", "left").na.fill(0, ["failed_checks"])


def multi_repo_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The three KPIs of every repository, from one build of models keyed by repository."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "repositories_")
    return repositories.kpi_rows(repositories.build(RawTables.load(spark, folder), wh, DEFAULT))


# ------------------------------------------------------------ typed inputs


class _Typed:
    """Lazily built staging relations, facts and dimension of one folder.

    Reports read these without publishing them; Spark reuses a repeated
    subplan's shuffle output within one query.
    """

    def __init__(self, spark: SparkSession, folder: str, p=DEFAULT):
        use_utc(spark)
        self.spark, self.p = spark, p
        self.raw = RawTables.load(spark, folder)
        self.commits = staging.stg_github_commits(self.raw.commits)
        self.prs = staging.stg_github_pull_requests(self.raw.pull_requests)
        self.issues = staging.stg_github_issues(self.raw.issues)

    def fact_prs(self) -> DataFrame:
        return facts.fact_pull_requests(self.prs)

    def fact_issues(self) -> DataFrame:
        return facts.fact_issues(self.issues)

    def dim(self) -> DataFrame:
        return contributors.dim_contributors(self.commits, self.prs, self.p)

    def labelled_issues(self) -> DataFrame:
        keyed = staging.typed_issues(latest_snapshot(self.raw.issues), keep=["record_id"])
        return analytics.issue_labels(facts.int_issues(keyed, keep=("record_id",)))

    def links(self) -> DataFrame:
        return analytics.merged_pr_commit_links(self.prs, self.commits)


# ----------------------------------------------------------------- reports


def issues_monthly_filled(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 1 over every calendar month from the start date."""
    t = _Typed(spark, folder)
    return analytics.issues_monthly_filled(t.fact_issues(), t.p)


def issue_closure_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of issues still open by age, per year of creation, open issues counted."""
    t = _Typed(spark, folder)
    return trends.issue_closure_survival(t.fact_issues(), t.p)


def kpi_restatements_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's KPI counts as first published and as they are now."""
    use_utc(spark)
    raw = RawTables.load(spark, folder)
    return trends.kpi_restatements_monthly(raw.issues, raw.pull_requests, DEFAULT)


def issues_by_label_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened and closed per month and normalised label."""
    t = _Typed(spark, folder)
    return analytics.issues_by_label_monthly(t.labelled_issues(), t.p)


def open_issue_backlog_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues at the end of each complete month."""
    t = _Typed(spark, folder)
    return analytics.open_issue_backlog_monthly(t.fact_issues(), t.p)


def issue_resolution_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Closed count, mean and median resolution hours per normalised label."""
    return analytics.issue_resolution_by_label(_Typed(spark, folder).labelled_issues())


def label_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of normalised labels used on the same issue, with overlap."""
    return analytics.label_cooccurrence(_Typed(spark, folder).labelled_issues())


SWEEP_THRESHOLDS = (0.5, 0.8, 0.9)


def concentration_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Bus factor at several coverage thresholds per complete quarter."""
    t = _Typed(spark, folder)
    return analytics.concentration_threshold_sweep(t.fact_prs(), t.p, SWEEP_THRESHOLDS)


def top_contributors_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The five authors with the most eligible merges per complete quarter."""
    t = _Typed(spark, folder)
    return analytics.top_contributors_per_quarter(t.fact_prs(), t.p, 5)


def abandoned_pull_requests_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests closed without merging per complete month."""
    t = _Typed(spark, folder)
    return analytics.abandoned_pull_requests_monthly(t.fact_prs(), t.prs, t.p)


def pr_cycle_time_percentiles_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and p90 merge cycle time per complete month."""
    t = _Typed(spark, folder)
    return analytics.pr_cycle_time_percentiles_monthly(t.fact_prs(), t.p)


def approx_cycle_time_quantiles_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p90 merge cycle time per complete month."""
    t = _Typed(spark, folder)
    return analytics.approx_cycle_time_quantiles_monthly(t.fact_prs(), t.p)


def stale_open_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Open pull requests older than thirty days at the reporting time."""
    t = _Typed(spark, folder)
    return analytics.stale_open_pull_requests(t.prs, t.p, 30)


def first_pr_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Human authors' first pull requests per complete quarter and how many merged."""
    t = _Typed(spark, folder)
    return analytics.first_pr_outcomes(t.fact_prs(), t.p)


def merged_pr_commit_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each merged pull request linked to the commit that landed it."""
    return _Typed(spark, folder).links().drop("merged_at")


def merges_per_merger_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests landed through merge commits per quarter and merger."""
    t = _Typed(spark, folder)
    return analytics.merges_per_merger_quarterly(t.links(), t.p)


def monthly_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 1 and KPI 2 side by side per month."""
    t = _Typed(spark, folder)
    return analytics.monthly_kpi_summary(
        kpis.fact_issues_monthly(t.fact_issues(), t.p), kpis.fact_pull_requests_monthly(t.fact_prs(), t.p)
    )


def commit_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Commit volume per complete month by author date."""
    t = _Typed(spark, folder)
    return analytics.commit_activity_monthly(t.commits, t.p)


def weekday_hour_commit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Commits and authors per UTC weekday and hour over all history."""
    return analytics.weekday_hour_commit_activity(_Typed(spark, folder).commits)


def approx_top_committers(spark: SparkSession, folder: str) -> DataFrame:
    """Commit authors holding at least one percent of a year's commits."""
    return analytics.approx_top_committers(_Typed(spark, folder).commits, 0.01)


def new_contributors_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Newcomers per complete month, humans and bots apart."""
    t = _Typed(spark, folder)
    return analytics.new_contributors_monthly(t.dim(), t.p)


def contributor_retention_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly cohorts and how many of them contribute in each later quarter."""
    t = _Typed(spark, folder)
    return analytics.contributor_retention_quarterly(t.commits, t.prs, t.dim(), t.p)


ROLLING_FIRST_DAY, ROLLING_LAST_DAY = "2023-01-01", "2026-07-14"


def rolling_90d_active_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contributors active in the trailing 90 days, per day."""
    t = _Typed(spark, folder)
    return analytics.rolling_active_contributors(
        t.commits, t.prs, t.dim(), t.p, ROLLING_FIRST_DAY, ROLLING_LAST_DAY, 90
    )


def approx_distinct_contributors_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct contributors per complete month."""
    t = _Typed(spark, folder)
    return analytics.approx_distinct_contributors_monthly(t.commits, t.prs, t.p)


def time_to_first_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each human contributor's first contribution to their first merge."""
    t = _Typed(spark, folder)
    return analytics.time_to_first_merge(t.dim(), t.fact_prs())


def bot_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Automated share of activity per complete month."""
    t = _Typed(spark, folder)
    return analytics.bot_share_monthly(t.commits, t.prs, t.issues, t.p)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user, issue-only authors included."""
    t = _Typed(spark, folder)
    return contributors.dim_users(t.commits, t.prs, t.issues)


def login_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts seen under more than one login."""
    t = _Typed(spark, folder)
    return contributors.login_history(t.commits, t.prs, t.issues)


# ----------------------------------------------------------------- history


def pull_request_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored state of each pull request with its validity interval."""
    use_utc(spark)
    return history.pull_request_snapshot_history(RawTables.load(spark, folder).pull_requests)


def reopened_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues closed and later reopened, from the snapshot log."""
    use_utc(spark)
    return history.reopened_issues(RawTables.load(spark, folder).issues)


def draft_to_ready_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests seen as drafts and later as ready for review."""
    use_utc(spark)
    return history.draft_to_ready_pull_requests(RawTables.load(spark, folder).pull_requests)


# ------------------------------------------------------ incremental staging

UPSERT_CUTOFF = "2026-01-01T00:00:00Z"


def _upsert(spark: SparkSession, folder: str, table: str, typed, columns: list[str]) -> DataFrame:
    use_utc(spark)
    raw = scan_raw(spark, table_path(folder, table))
    cutoff = utc_instant(UPSERT_CUTOFF)
    state = state_stream.StateTable(Warehouse.fresh(spark), "staging", f"{table}_state", state_stream.buckets_for(raw))
    merge = state_stream.LatestStateSink(state, typed)
    merge(raw.filter(F.col("loaded_at") < cutoff), 0)
    merge(raw.filter(F.col("loaded_at") >= cutoff), 1)
    return state.current(typed(raw.limit(0))).select(*columns)


def upsert_stg_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commit staging state after merging the newest raw batch by record."""
    return _upsert(spark, folder, "raw_commits", staging.typed_commits, staging.COMMIT_COLUMNS)


def upsert_stg_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pull request staging state after upserting the newest snapshots by record."""
    return _upsert(spark, folder, "raw_pull_requests", staging.typed_pull_requests, staging.PULL_REQUEST_COLUMNS)


def upsert_stg_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue staging state after upserting the newest snapshots by record."""
    return _upsert(spark, folder, "raw_issues", staging.typed_issues, staging.ISSUE_COLUMNS)


# ------------------------------------------------------- build and checks


def _built(spark: SparkSession, folder: str) -> tuple[ModelBuild, dict[str, DataFrame]]:
    models = _models(spark, folder)
    models.build_all()
    relations = {name: pub.frame for name, pub in models.published.items()}
    relations.update(models.raw.by_name())
    return models, relations


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish every relation, run the 35 checks; one row per relation."""
    models, relations = _built(spark, folder)
    models.last_quality = quality.quality_report(relations).collect()
    return build_summary(models)


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check relation by relation, holding back whatever reads a failed one."""
    return gate.gated_build(_models(spark, folder))


INCREMENTAL_CUTOFF = "2026-06-01T00:00:00Z"


def incremental_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all relations from the raw rows loaded before June 2026, bring them up to date with the later ones alone,
    and report every figure that changed."""
    use_utc(spark)
    raw, cutoff, root = RawTables.load(spark, folder).by_name(), utc_instant(INCREMENTAL_CUTOFF), new_run_dir(spark, "incremental")
    loads = [RawTables(*(t.filter(when) for t in raw.values())) for when in (F.col("loaded_at") < cutoff, F.col("loaded_at") >= cutoff)]
    state, figures = incremental.BuildState(spark), []
    for number, rows in enumerate(loads):
        state = incremental.updated(state, rows, DEFAULT, f"{root}/{number}")
        published = incremental.publish(state, Warehouse.fresh(spark), DEFAULT)
        figures.append(materialize(incremental.measures(published), "measures"))
    return incremental.changed_measures(*figures)


KPI_CALLS = """
select timestamp '{as_of}' as as_of, 'closed_to_opened_ratio' as kpi, month as period, closed_to_opened_ratio as value
from issues_monthly(as_of => timestamp '{as_of}', start_date => timestamp '{start_date}')
union all
select timestamp '{as_of}', 'avg_cycle_time_hours', month, avg_cycle_time_hours
from pull_requests_monthly(as_of => timestamp '{as_of}', start_date => timestamp '{start_date}')
union all
select timestamp '{as_of}', 'contributors_needed', quarter, cast(contributors_needed as double)
from contributor_concentration(as_of => timestamp '{as_of}', start_date => timestamp '{start_date}', threshold => 0.5D)
union all
select timestamp '{as_of}', 'active_contributors', timestamp '{as_of}', cast(count_if(is_active) as double)
from contributors(as_of => timestamp '{as_of}', active_months => 6)
"""
KPI_DATES = ("2025-02-10T00:00:00Z", "2026-07-15T00:00:00Z")


def kpi_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The KPIs of two reporting dates, called from SQL with a start date, threshold and activity window of their own."""
    models = _models(spark, folder)
    models.fact_issues(), models.fact_pull_requests(), models.dim_contributors()
    sql_functions.publish_functions(spark, models.wh, models.p)
    return run_sql(spark, " union all ".join(KPI_CALLS.format(as_of=date, start_date="2024-05-15T00:00:00Z") for date in KPI_DATES))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 declared not-null checks after a build."""
    return quality.check_not_null(_built(spark, folder)[1])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated values found by the 10 declared uniqueness checks after a build."""
    return quality.check_unique(_built(spark, folder)[1])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 35 declared data tests after a build, with failure counts."""
    return quality.quality_report(_built(spark, folder)[1])


ADHOC_EXAMPLE = """
select a.author_login, a.total_prs, a.merged_prs, a.merge_rate, d.last_contribution_at
from marts.mart_contributor_activity a
join marts.dim_contributors d using (author_id)
order by a.total_prs desc, a.author_id
limit 20
"""


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then run SQL over the published relations (here: the 20 busiest)."""
    _built(spark, folder)
    return run_sql(spark, ADHOC_EXAMPLE)


# ------------------------------------------------------------------ graphs


def _merge_edges(t: _Typed) -> DataFrame:
    return t.links().filter(
        F.col("author_id").isNotNull() & F.col("merger_id").isNotNull() & (F.col("author_id") != F.col("merger_id"))
    )


def merge_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of people linked by who merged whose pull requests."""
    edges = _merge_edges(_Typed(spark, folder)).select(F.col("author_id").alias("src"), F.col("merger_id").alias("dst"))
    return graph.connected_components(edges).select(
        F.col("id").alias("author_id"), F.col("component").alias("component_id"), F.col("size").alias("component_size")
    )


def maintainer_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of people in the merge network, votes going from author to merger."""
    edges = materialize(
        _merge_edges(_Typed(spark, folder))
        .groupBy(F.col("author_id").alias("src"), F.col("merger_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight")),
        "merge-edges",
    )
    ranks = graph.pagerank(edges)
    in_weight = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("in_weight"))
    return ranks.join(in_weight, "id", "left").select(
        F.col("id").alias("author_id"), "rank", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")
    )


# --------------------------------------------------------------- streaming


def stream_ingest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous commit ingest over the landed page files; returns the appended rows."""
    store = _raw_store(spark, folder)
    query = ingest_stream.stream_ingest(
        spark, store, COMMITS, table_path(folder, "commit_pages"), SCHEDULED_RUN, DEFAULT.since, new_run_dir(spark, "stream-checkpoint")
    )
    query.awaitTermination()
    return store.written("raw_commits", SCHEDULED_RUN.day)


def _live_state(spark: SparkSession, folder: str, table: str, name: str) -> state_stream.StateTable:
    """An empty state with as many buckets as the raw table's rows ask for."""
    buckets = state_stream.buckets_for(scan_raw(spark, table_path(folder, table)))
    return state_stream.StateTable(Warehouse.fresh(spark), "staging", name, buckets)


def stream_latest_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed state of every pull request, kept current from a stream of raw rows."""
    use_utc(spark)
    state = _live_state(spark, folder, "raw_pull_requests", "stg_github_pull_requests_live")
    query = state_stream.stream_latest(
        spark, table_path(folder, "raw_pull_requests"), state, staging.typed_pull_requests,
        new_run_dir(spark, "stream-checkpoint"),
    )
    query.awaitTermination()
    return state.current().select(*staging.PULL_REQUEST_COLUMNS)


def stream_daily_commit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per author and day of authoring, kept current from a stream of raw rows."""
    use_utc(spark)
    state = _live_state(spark, folder, "raw_commits", "stg_github_commits_live")
    query = state_stream.stream_latest(
        spark, table_path(folder, "raw_commits"), state, staging.typed_commits, new_run_dir(spark, "stream-checkpoint"),
    )
    query.awaitTermination()
    return state_stream.daily_commit_counts(state.current())


# ---------------------------------------------------------------- learning

MERGE_MODEL_SPLIT = "2026-01-01T00:00:00Z"


def pr_merge_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Merge probability of recently closed pull requests, learned from older ones."""
    t = _Typed(spark, folder)
    return learn.pr_merge_likelihood(t.commits, t.prs, t.issues, MERGE_MODEL_SPLIT, t.p.as_of)


CHURN_DATE = date(2026, 4, 1)


def contributor_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each contributor of the last quarter makes no contribution in the next one."""
    t = _Typed(spark, folder)
    return learn.contributor_churn_risk(t.commits, t.prs, t.issues, t.dim(), CHURN_DATE)


def bot_account_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour-based bot score per account, next to the login-substring rule."""
    t = _Typed(spark, folder)
    types = learn.account_types(t.raw.commits, t.raw.pull_requests, t.raw.issues)
    return learn.bot_account_classifier(t.commits, t.prs, t.issues, types, t.dim())


def issue_label_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested normalised labels for unlabelled issues, learned from labelled ones."""
    use_utc(spark)
    return learn.issue_label_suggestion(RawTables.load(spark, folder).issues)


# Oracle SQL (DuckDB dialect) with the loader jobs' fixed parameters.
_RUN_SQL_PARAMS = {
    "since": DEFAULT.since,
    "batch_id": SCHEDULED_RUN.batch_id,
    "loaded_at": SCHEDULED_RUN.loaded_at.replace("T", " ").rstrip("Z"),
}
SCHEDULED_INGEST_COMMITS_SQL = ingest_mod.INGEST_COMMITS_SQL.format(**_RUN_SQL_PARAMS)
SCHEDULED_INGEST_PULL_REQUESTS_SQL = ingest_mod.INGEST_PULL_REQUESTS_SQL.format(**_RUN_SQL_PARAMS)
SCHEDULED_INGEST_ISSUES_SQL = ingest_mod.INGEST_ISSUES_SQL.format(**_RUN_SQL_PARAMS)
SCHEDULED_LOAD_RUN_SQL = ingest_mod.LOAD_RUN_SQL.format(**_RUN_SQL_PARAMS)
SCHEDULED_ISSUE_FEED_SPLIT_SQL = ingest_mod.ISSUE_FEED_SPLIT_SQL.format(**_RUN_SQL_PARAMS)
LOAD_WATERMARKS_SQL = maintenance.LOAD_WATERMARKS_SQL.format(since=DEFAULT.since)
STREAM_DAILY_COMMIT_COUNTS_SQL = state_stream.daily_commit_counts_sql(staging.STG_GITHUB_COMMITS_SQL)
SOURCE_FRESHNESS_SQL = maintenance.SOURCE_FRESHNESS_SQL.format(
    now=FRESHNESS_NOW.replace("T", " ").replace("Z", "+00"), max_age_hours=24
)


def commit_generation_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Generation number of every stored commit in the commit graph."""
    use_utc(spark)
    return commit_graph.commit_generation_numbers(RawTables.load(spark, folder).commits)
