"""Project-health reports beyond the published KPIs.

Every report takes typed relations (staging, facts, the contributor
dimension) and parameters, and returns a DataFrame. Periods are UTC; a
period is complete when it starts before the period containing as_of.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.columns import normalized_label, period_start, utc_instant, whole_days, whole_hours
from forgepulse.operators.quantiles import nearest_rank
from forgepulse.params import Params
from forgepulse.plans import kpis
from forgepulse.plans.contributors import CONTRIBUTIONS_SQL, DIM_CONTRIBUTORS_SQL, contributions
from forgepulse.plans.facts import FACT_ISSUES_SQL, FACT_PULL_REQUESTS_SQL
from forgepulse.plans.kpis import (
    MERGES_PER_AUTHOR_QUARTER_SQL,
)
from forgepulse.plans.staging import (
    LATEST_RAW_SQL,
    STG_GITHUB_COMMITS_SQL,
    STG_GITHUB_ISSUES_SQL,
    STG_GITHUB_PULL_REQUESTS_SQL,
)

def months(n: int) -> F.Column:
    return F.expr(f"INTERVAL {n} MONTH")


def _in_window(col: F.Column, p: Params, unit: str) -> F.Column:
    """Period start on or after start_date and before the current period."""
    return (col >= utc_instant(p.start_date)) & (col < kpis.current_period(unit, p))


def period_calendar(spark_df: DataFrame, p: Params, unit: str, name: str) -> DataFrame:
    """Every period start from start_date up to the last complete period.

    The calendar is generated from the parameters with ``sequence`` on one
    row of ``spark_df``'s session; it has one row per period.
    """
    step = months(3) if unit == "quarter" else months(1)
    last = kpis.current_period(unit, p) - step
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(period_start(unit, utc_instant(p.start_date)), last, step)).alias(name)
    )


# ------------------------------------------------------------------- issues


def issues_monthly_filled(fact_issues: DataFrame, p: Params) -> DataFrame:
    """KPI 1 over every calendar month, months without activity included."""
    flows = kpis.issue_flows(fact_issues, p)
    cal = period_calendar(fact_issues, p, "month", "month")
    filled = cal.join(flows, "month", "left").select(
        "month",
        F.coalesce("opened_count", F.lit(0)).cast("bigint").alias("opened_count"),
        F.coalesce("closed_count", F.lit(0)).cast("bigint").alias("closed_count"),
    )
    ratio = kpis.closed_to_opened(filled)
    return ratio.select(
        "month", "opened_count", "closed_count", "closed_to_opened_ratio",
        kpis.change_from_previous_row(ratio, "closed_to_opened_ratio", "month").alias("ratio_mom_change"),
    )


def issue_labels(issues_with_key: DataFrame) -> DataFrame:
    """One row per (issue, normalised label); spelling variants folded, repeats removed.

    ``issues_with_key`` carries ``record_id`` and the ``labels`` JSON text.
    """
    names = F.explode(F.from_json("labels", schemas.LABELS)).alias("l")
    return (
        issues_with_key.select("*", names)
        .select("*", normalized_label(F.col("l.name")).alias("label"))
        .drop("l")
        .filter(F.col("label").isNotNull())
        .dropDuplicates(["record_id", "label"])
    )


def issues_by_label_monthly(labelled: DataFrame, p: Params) -> DataFrame:
    """Issues opened and closed per month and normalised label."""
    opened = (
        labelled.select("label", period_start("month", "created_at").alias("month"))
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month", "label").agg(F.count(F.lit(1)).alias("opened_count"))
    )
    closed = (
        labelled.filter(F.col("closed_at").isNotNull())
        .select("label", period_start("month", "closed_at").alias("month"))
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month", "label").agg(F.count(F.lit(1)).alias("closed_count"))
    )
    return opened.join(closed, ["month", "label"], "full").select(
        "month", "label",
        F.coalesce("opened_count", F.lit(0)).cast("bigint").alias("opened_count"),
        F.coalesce("closed_count", F.lit(0)).cast("bigint").alias("closed_count"),
    )


def open_issue_backlog_monthly(fact_issues: DataFrame, p: Params) -> DataFrame:
    """Open issues at the end of each complete month.

    An issue is open at month end E when created_at < E and closed_at is
    null or at or after E. Each issue becomes +1 at the first month end after
    its creation and -1 at the first month end after its close; a running
    sum over the month-end series (one row per month of history) gives the
    stock.
    """
    created_m = period_start("month", "created_at")
    closed_m = period_start("month", "closed_at")
    live = fact_issues.filter(F.col("created_at").isNotNull()).filter(
        F.col("closed_at").isNull() | (closed_m >= created_m + months(1))
    )
    deltas = live.select((created_m + months(1)).alias("month_end"), F.lit(1).alias("d")).unionByName(
        live.filter(F.col("closed_at").isNotNull()).select((closed_m + months(1)).alias("month_end"), F.lit(-1).alias("d"))
    )
    cal = period_calendar(fact_issues, p, "month", "month").select((F.col("month") + months(1)).alias("month_end"), F.lit(0).alias("d"))
    per_end = deltas.unionByName(cal).groupBy("month_end").agg(F.sum("d").alias("d"))
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = per_end.select("month_end", F.sum("d").over(upto).alias("open_issues"))
    month = F.col("month_end") - months(1)
    return stock.select(month.alias("month"), F.col("open_issues").cast("bigint").alias("open_issues")).filter(
        _in_window(F.col("month"), p, "month")
    )


def issue_resolution_by_label(labelled: DataFrame) -> DataFrame:
    """Per normalised label: issues, closed ones, mean and median resolution hours."""
    base = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("closed_at").isNotNull()).alias("closed_issues"),
        F.avg(F.when(F.col("closed_at").isNotNull(), F.col("resolution_time_hours"))).alias("avg_resolution_hours"),
    )
    closed = labelled.filter(F.col("closed_at").isNotNull())
    med = nearest_rank(closed, ["label"], "resolution_time_hours", {"median_resolution_hours": 0.5})
    return base.join(med.drop("n"), "label", "left").select(
        "label", "issues", "closed_issues", "avg_resolution_hours",
        F.col("median_resolution_hours").cast("bigint").alias("median_resolution_hours"),
    )


def label_cooccurrence(labelled: DataFrame) -> DataFrame:
    """Counts and Jaccard overlap of every pair of labels found on one issue.

    Pairs are formed inside each issue's own label set, which is bounded by
    the repository's label catalogue; the pair counts are then aggregated.
    """
    a = labelled.select("record_id", F.col("label").alias("label_a"))
    b = labelled.select("record_id", F.col("label").alias("label_b"))
    pairs = a.join(b, "record_id").filter(F.col("label_a") < F.col("label_b"))
    together = pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("issues"))
    per_label = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    na = per_label.select(F.col("label").alias("label_a"), F.col("n").alias("na"))
    nb = per_label.select(F.col("label").alias("label_b"), F.col("n").alias("nb"))
    return together.join(na, "label_a").join(nb, "label_b").select(
        "label_a", "label_b", "issues",
        (F.col("issues") / (F.col("na") + F.col("nb") - F.col("issues"))).alias("jaccard"),
    )


# -------------------------------------------------------------- pull requests


def concentration_threshold_sweep(fact_pull_requests: DataFrame, p: Params, thresholds: Sequence[float]) -> DataFrame:
    return kpis.concentration_sweep(fact_pull_requests, p, thresholds).select(
        "quarter", "threshold", "total_quarter_prs", "contributors_needed"
    )


def top_contributors_per_quarter(fact_pull_requests: DataFrame, p: Params, k: int = 5) -> DataFrame:
    """The k authors with the most eligible merges per complete quarter, with their share."""
    n = kpis.merges_per_author_quarter(fact_pull_requests, p).filter(F.col("author_id").isNotNull())
    totals = n.groupBy("quarter").agg(F.sum("n").alias("_total"))
    w = Window.partitionBy("quarter").orderBy(F.col("n").desc(), F.col("author_id"))
    top = n.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "quarter").select(
        "quarter", F.col("rank").cast("int").alias("rank"), "author_id",
        F.col("n").cast("bigint").alias("merged_prs"),
        F.try_divide(F.col("n").cast("double"), F.col("_total")).alias("share"),
    )


def abandoned_pull_requests_monthly(fact_pull_requests: DataFrame, stg_pull_requests: DataFrame, p: Params) -> DataFrame:
    """Closed pull requests per month of closing, and those closed without merging."""
    month = period_start("month", "closed_at")
    return (
        stg_pull_requests.filter(F.col("closed_at").isNotNull())
        .select(month.alias("month"), "merged_at")
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("closed_prs"),
            F.count_if(F.col("merged_at").isNull()).alias("closed_unmerged"),
        )
        .withColumn("unmerged_share", F.col("closed_unmerged") / F.col("closed_prs"))
    )


def eligible_cycle_times(fact_pull_requests: DataFrame, p: Params) -> DataFrame:
    """Month of merge and whole-hour cycle time of KPI 2's eligible pull requests."""
    return (
        kpis.eligible_merges(fact_pull_requests)
        .filter(F.col("merged_at") < kpis.current_period("month", p))
        .select(period_start("month", "merged_at").alias("month"), "cycle_time_hours")
        .filter(F.col("month") >= utc_instant(p.start_date))
        .filter(F.col("cycle_time_hours").isNotNull())
    )


def pr_cycle_time_percentiles_monthly(fact_pull_requests: DataFrame, p: Params) -> DataFrame:
    """Exact nearest-rank median and 90th percentile cycle time per complete month."""
    values = eligible_cycle_times(fact_pull_requests, p)
    ranks = nearest_rank(values, ["month"], "cycle_time_hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    top = values.groupBy("month").agg(F.max("cycle_time_hours").alias("max_hours"))
    return ranks.join(top, "month").select(
        "month", F.col("n").alias("merged_prs"), "p50_hours", "p90_hours", "max_hours"
    )


def approx_cycle_time_quantiles_monthly(fact_pull_requests: DataFrame, p: Params, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 cycle time per month from a bounded-size summary.

    ``percentile_approx`` keeps a mergeable quantile summary per month whose
    rank error is at most n / accuracy, and returns values from the data.
    """
    values = eligible_cycle_times(fact_pull_requests, p)
    q = F.percentile_approx("cycle_time_hours", [0.5, 0.9], accuracy)
    return values.groupBy("month").agg(F.count(F.lit(1)).alias("merged_prs"), q.alias("q")).select(
        "month", "merged_prs",
        F.col("q")[0].cast("bigint").alias("p50_hours_approx"),
        F.col("q")[1].cast("bigint").alias("p90_hours_approx"),
    )


def stale_open_pull_requests(stg_pull_requests: DataFrame, p: Params, days: int = 30) -> DataFrame:
    """Open pull requests (no close, no merge) created more than ``days`` before as_of."""
    as_of = utc_instant(p.as_of)
    cutoff = as_of - F.expr(f"INTERVAL {days} DAYS")
    return stg_pull_requests.filter(
        F.col("closed_at").isNull() & F.col("merged_at").isNull() & (F.col("created_at") < cutoff)
    ).select(
        "pr_number", "author_id", "is_draft", "is_bot", "created_at",
        whole_days(F.col("created_at"), as_of).alias("age_days"),
    )


def first_pr_outcomes(fact_pull_requests: DataFrame, p: Params) -> DataFrame:
    """Per complete quarter: human authors' first pull requests and how many merged."""
    first = (
        fact_pull_requests.filter(~F.col("is_bot") & F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("author_id")
        .agg(
            F.min(
                F.struct(
                    F.col("created_at"), F.col("pr_number").isNull().alias("no_number"),
                    F.col("pr_number"), F.col("is_merged"),
                )
            ).alias("f")
        )
        .select(period_start("quarter", "f.created_at").alias("quarter"), F.col("f.is_merged").alias("merged"))
        .filter(_in_window(F.col("quarter"), p, "quarter"))
    )
    return first.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("first_prs"),
        F.count_if("merged").alias("first_prs_merged"),
    ).withColumn("first_pr_merge_rate", F.col("first_prs_merged") / F.col("first_prs"))


def merged_pr_commit_links(stg_pull_requests: DataFrame, stg_commits: DataFrame) -> DataFrame:
    """Each merged pull request with the commit that landed it, if stored.

    Commits are reduced to one row per sha first; a value is kept only when
    all commits sharing the sha agree on it.
    """

    def agreed(c: str) -> F.Column:
        same = (F.min(c).eqNullSafe(F.max(c))) & (F.count(c) == F.count(F.lit(1)))
        return F.when(same, F.max(c))

    landed = stg_commits.filter(F.col("commit_sha").isNotNull()).groupBy("commit_sha").agg(
        agreed("author_id").alias("merger_id"),
        agreed("is_merge_commit").alias("is_merge_commit"),
        agreed("authored_at").alias("authored_at"),
    )
    prs = stg_pull_requests.filter(F.col("merged_at").isNotNull()).select(
        "pr_number", "author_id", "merge_commit_sha", "merged_at"
    )
    joined = prs.join(landed, prs["merge_commit_sha"] == landed["commit_sha"], "left")
    return joined.select(
        "pr_number", "author_id", "merge_commit_sha",
        F.col("commit_sha").isNotNull().alias("commit_found"),
        "merger_id",
        F.when(F.col("is_merge_commit"), "merge").when(~F.col("is_merge_commit"), "squash").alias("merge_kind"),
        whole_hours("merged_at", "authored_at").alias("landed_gap_hours"),
        "merged_at",
    )


def merges_per_merger_quarterly(links: DataFrame, p: Params) -> DataFrame:
    """Pull requests landed through merge commits, per complete quarter and merger."""
    rows = links.filter((F.col("merge_kind") == "merge") & F.col("merger_id").isNotNull()).filter(
        (F.col("merged_at") >= utc_instant(p.start_date)) & (F.col("merged_at") < kpis.current_period("quarter", p))
    )
    return rows.groupBy(period_start("quarter", "merged_at").alias("quarter"), "merger_id").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.count_distinct("author_id").alias("distinct_authors"),
        F.count_if(F.col("author_id") == F.col("merger_id")).alias("self_merges"),
    )


def monthly_kpi_summary(issues_monthly: DataFrame, prs_monthly: DataFrame) -> DataFrame:
    """KPI 1 and KPI 2 side by side per month (full outer join, nothing recomputed)."""
    return issues_monthly.join(prs_monthly, "month", "full").select(
        "month", "opened_count", "closed_count", "closed_to_opened_ratio", "total_merged_prs",
        "avg_cycle_time_hours", "ratio_mom_change", "cycle_time_mom_change",
    )


# ------------------------------------------------------------------ commits


def commit_activity_monthly(stg_commits: DataFrame, p: Params) -> DataFrame:
    """Commits, merge commits, bot commits and authors per complete month of author date."""
    return (
        stg_commits.select("*", period_start("month", "authored_at").alias("month"))
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_if("is_merge_commit").alias("merge_commits"),
            F.count_if("is_bot").alias("bot_commits"),
            F.count_distinct("author_id").alias("distinct_authors"),
            F.count_if(F.col("author_id").isNull()).alias("unlinked_commits"),
        )
    )


def weekday_hour_commit_activity(stg_commits: DataFrame) -> DataFrame:
    """Commits, authors and bot commits per UTC ISO weekday and hour, all 168 cells."""
    cells = (
        stg_commits.filter(F.col("authored_at").isNotNull())
        .select(
            (F.weekday("authored_at") + 1).alias("weekday"), F.hour("authored_at").alias("hour"),
            "author_id", "is_bot",
        )
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_distinct("author_id").alias("distinct_authors"),
            F.count_if("is_bot").alias("bot_commits"),
        )
    )
    grid = stg_commits.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
    ).select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(cells, ["weekday", "hour"], "left").select(
        "weekday", "hour",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("commits", "distinct_authors", "bot_commits")],
    )


def approx_top_committers(stg_commits: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC year, the commit authors holding at least ``share`` of that year's commits.

    A frequent-items sketch per year, of fixed size however many authors there
    are, names the candidates: at most twice as many as can hold the share. Only
    the candidates' commits are then counted.
    """
    rows = stg_commits.filter(F.col("author_id").isNotNull() & F.col("authored_at").isNotNull()).select(
        F.year("authored_at").alias("year"), "author_id"
    )
    most = math.ceil(2 / share)
    sketched = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("_t"), F.expr(f"approx_top_k(author_id, {most}, {100 * most})").alias("top")
    )
    candidates = sketched.select("year", "_t", F.explode("top.item").alias("author_id"))
    return (
        rows.join(F.broadcast(candidates), ["year", "author_id"])  # 2 / share rows for each year
        .groupBy("year", "author_id", "_t")
        .agg(F.count(F.lit(1)).alias("commits_estimate"))
        .filter(F.col("commits_estimate") * 1000 >= F.col("_t") * round(share * 1000))
        .select(F.col("year").cast("int").alias("year"), "author_id", "commits_estimate")
    )


# -------------------------------------------------------------- contributors


def new_contributors_monthly(dim: DataFrame, p: Params) -> DataFrame:
    """Contributors by month of first contribution, humans and bots apart."""
    return (
        dim.select(period_start("month", "first_contribution_at").alias("month"), "is_bot")
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("new_contributors"),
            F.count_if(~F.col("is_bot")).alias("new_humans"),
            F.count_if(F.col("is_bot")).alias("new_bots"),
        )
    )


def contributor_retention_quarterly(stg_commits: DataFrame, stg_pull_requests: DataFrame, dim: DataFrame, p: Params) -> DataFrame:
    """Cohorts by quarter of first contribution, and how many are active in each later quarter."""
    quarter = period_start("quarter", "contribution_at")
    active = (
        contributions(stg_commits, stg_pull_requests)
        .filter(F.col("contribution_at").isNotNull())
        .select("author_id", quarter.alias("quarter"))
        .distinct()
    )
    cohorts = dim.select("author_id", period_start("quarter", "first_contribution_at").alias("cohort_quarter")).filter(
        _in_window(F.col("cohort_quarter"), p, "quarter")
    )
    sizes = cohorts.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = kpis.current_period("quarter", p) - months(3)
    grid = sizes.select(
        "cohort_quarter", "cohort_size",
        F.posexplode(F.sequence("cohort_quarter", last, months(3))).alias("quarter_index", "quarter"),
    )
    kept = active.join(cohorts, "author_id").groupBy("cohort_quarter", "quarter").agg(
        F.count(F.lit(1)).alias("active_authors")
    )
    return grid.join(kept, ["cohort_quarter", "quarter"], "left").select(
        "cohort_quarter", "quarter", F.col("quarter_index").cast("int").alias("quarter_index"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_authors", F.lit(0)).cast("bigint").alias("active_authors"),
    )


def rolling_active_contributors(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, dim: DataFrame, p: Params,
    first_day: str, last_day: str, days: int = 90,
) -> DataFrame:
    """Distinct contributors active in the trailing ``days`` days, for every day.

    Each author's activity days become covered intervals [d, d + days - 1];
    overlapping intervals merge per author (at most one row per author and
    active day), and +1/-1 at interval edges with a running sum over the
    day calendar gives the count, with no per-day set of authors.
    """
    days_active = (
        contributions(stg_commits, stg_pull_requests)
        .filter(F.col("contribution_at").isNotNull())
        .select("author_id", F.to_date("contribution_at").alias("d"))
        .distinct()
    )
    humans = dim.select("author_id", (~F.col("is_bot")).alias("human"))
    by_author = Window.partitionBy("author_id").orderBy("d")
    gap = F.datediff(F.col("d"), F.lag("d").over(by_author))
    starts = days_active.withColumn("_new", F.coalesce((gap > days).cast("int"), F.lit(1)))
    grouped = starts.withColumn("_run", F.sum("_new").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    runs = grouped.groupBy("author_id", "_run").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    runs = runs.join(humans, "author_id", "left")
    edges = runs.select(F.col("lo").alias("day"), F.lit(1).alias("a"), F.coalesce(F.col("human").cast("int"), F.lit(0)).alias("h")).unionByName(
        runs.select(
            F.date_add("hi", days).alias("day"), F.lit(-1).alias("a"),
            (-F.coalesce(F.col("human").cast("int"), F.lit(0))).alias("h"),
        )
    )
    cal = stg_commits.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"),
        F.lit(0).alias("a"), F.lit(0).alias("h"),
    )
    per_day = edges.unionByName(cal).groupBy("day").agg(F.sum("a").alias("a"), F.sum("h").alias("h"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.select("day", F.sum("a").over(upto).alias("active_contributors"), F.sum("h").over(upto).alias("active_humans"))
        .filter((F.col("day") >= F.to_date(F.lit(first_day))) & (F.col("day") <= F.to_date(F.lit(last_day))))
        .select("day", F.col("active_contributors").cast("bigint"), F.col("active_humans").cast("bigint"))
    )


def approx_distinct_contributors_monthly(stg_commits: DataFrame, stg_pull_requests: DataFrame, p: Params, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contributors per complete month (relative sd ``rsd``)."""
    month = period_start("month", "contribution_at")
    return (
        contributions(stg_commits, stg_pull_requests)
        .select(month.alias("month"), "author_id")
        .filter(_in_window(F.col("month"), p, "month"))
        .groupBy("month")
        .agg(F.approx_count_distinct("author_id", rsd).cast("bigint").alias("contributors_estimate"))
    )


def time_to_first_merge(dim: DataFrame, fact_pull_requests: DataFrame) -> DataFrame:
    """For each human contributor: first contribution, first merge and the hours between."""
    merged = fact_pull_requests.filter(F.col("is_merged")).groupBy("author_id").agg(
        F.min("merged_at").alias("first_merged_at")
    )
    return dim.filter(~F.col("is_bot")).join(merged, "author_id", "left").select(
        "author_id", "first_contribution_at", "first_merged_at",
        whole_hours("first_contribution_at", "first_merged_at").alias("hours_to_first_merge"),
    )


def bot_share_monthly(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame, p: Params) -> DataFrame:
    """Automated share of pull requests, issues and commits per complete month."""

    def per_month(df: DataFrame, ts: str, kind: str) -> DataFrame:
        return (
            df.select(period_start("month", ts).alias("month"), "is_bot")
            .filter(_in_window(F.col("month"), p, "month"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias(kind), F.count_if("is_bot").alias(f"bot_{kind}"))
        )

    cal = period_calendar(stg_commits, p, "month", "month")
    out = (
        cal.join(per_month(stg_pull_requests, "created_at", "prs"), "month", "left")
        .join(per_month(stg_issues, "created_at", "issues"), "month", "left")
        .join(per_month(stg_commits, "authored_at", "commits"), "month", "left")
    )
    counts = ["prs", "bot_prs", "issues", "bot_issues", "commits", "bot_commits"]
    out = out.select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    bots = F.col("bot_prs") + F.col("bot_issues") + F.col("bot_commits")
    total = F.col("prs") + F.col("issues") + F.col("commits")
    return out.withColumn("bot_share", F.try_divide(bots.cast("double"), total))


# Oracle SQL (DuckDB dialect), written as direct brute force over the
# model SQL, with the default parameters: start_date 2023-01-01, as_of
# 2026-07-15 (current month and quarter both start 2026-07-01).
MONTHS_SQL = (
    "select unnest(generate_series(timestamp '2023-01-01', timestamp '2026-06-01', interval 1 month)) as month"
)
IN_MONTHS = "between timestamp '2023-01-01' and timestamp '2026-06-01'"

ISSUES_MONTHLY_FILLED_SQL = f"""
with f as ({FACT_ISSUES_SQL}),
cal as ({MONTHS_SQL}),
o as (select date_trunc('month', created_at) as m, count(*) as n from f group by 1),
c as (select date_trunc('month', closed_at) as m, count(*) as n from f where is_closed group by 1),
j as (
  select cal.month, coalesce(o.n, 0)::bigint as opened_count, coalesce(c.n, 0)::bigint as closed_count
  from cal left join o on o.m = cal.month left join c on c.m = cal.month
),
r as (select *, closed_count::double / nullif(opened_count, 0) as closed_to_opened_ratio from j)
select month, opened_count, closed_count, closed_to_opened_ratio,
       closed_to_opened_ratio - lag(closed_to_opened_ratio) over (order by month) as ratio_mom_change
from r
"""

LABELLED_ISSUES_SQL = f"""
select distinct record_id, created_at, closed_at, date_sub('hour', created_at, closed_at) as resolution_time_hours, label
from (
  select record_id, created_at, closed_at, lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) as label
  from (
    select record_id,
           try_cast(json_extract_string(data, '$.created_at') as timestamptz) at time zone 'UTC' as created_at,
           try_cast(json_extract_string(data, '$.closed_at') as timestamptz) at time zone 'UTC' as closed_at,
           unnest(json_extract_string(data, '$.labels[*].name')) as n
    from ({LATEST_RAW_SQL.format(table="raw_issues")})
  )
)
where label is not null and label <> ''
"""

ISSUES_BY_LABEL_MONTHLY_SQL = f"""
with l as ({LABELLED_ISSUES_SQL}),
o as (select date_trunc('month', created_at) as month, label, count(*) as opened_count from l group by all),
c as (select date_trunc('month', closed_at) as month, label, count(*) as closed_count
      from l where closed_at is not null group by all)
select coalesce(o.month, c.month) as month, coalesce(o.label, c.label) as label,
       coalesce(opened_count, 0)::bigint as opened_count, coalesce(closed_count, 0)::bigint as closed_count
from o full join c on o.month = c.month and o.label = c.label
where coalesce(o.month, c.month) {IN_MONTHS}
"""

OPEN_ISSUE_BACKLOG_MONTHLY_SQL = f"""
with f as ({FACT_ISSUES_SQL}), cal as ({MONTHS_SQL})
select month, (select count(*) from f
               where created_at < month + interval 1 month
                 and (closed_at is null or closed_at >= month + interval 1 month))::bigint as open_issues
from cal
"""

TOP_CONTRIBUTORS_PER_QUARTER_SQL = f"""
with n as (select * from ({MERGES_PER_AUTHOR_QUARTER_SQL}) where author_id is not null),
r as (select quarter, author_id, n,
             row_number() over (partition by quarter order by n desc, author_id) as rk,
             sum(n) over (partition by quarter) as tot from n)
select quarter, rk::int as rank, author_id, n::bigint as merged_prs, n::double / nullif(tot, 0) as share
from r where rk <= 5
"""

ABANDONED_PULL_REQUESTS_MONTHLY_SQL = f"""
select date_trunc('month', closed_at) as month, count(*)::bigint as closed_prs,
       (count(*) filter (where merged_at is null))::bigint as closed_unmerged,
       (count(*) filter (where merged_at is null))::double / count(*) as unmerged_share
from ({STG_GITHUB_PULL_REQUESTS_SQL})
where closed_at is not null and date_trunc('month', closed_at) {IN_MONTHS}
group by 1
"""

PR_CYCLE_TIME_PERCENTILES_MONTHLY_SQL = f"""
with v as (
  select date_trunc('month', merged_at) as month, cycle_time_hours as x from ({FACT_PULL_REQUESTS_SQL})
  where is_merged and not is_draft and not is_bot and merged_at < timestamp '2026-07-01'
    and cycle_time_hours is not null and date_trunc('month', merged_at) >= timestamp '2023-01-01'
),
r as (select month, x, row_number() over (partition by month order by x) as rn,
             count(*) over (partition by month) as n from v)
select month, max(n)::bigint as merged_prs,
       min(x) filter (where rn * 2 >= n) as p50_hours,
       min(x) filter (where rn * 10 >= n * 9) as p90_hours,
       max(x) as max_hours
from r group by month
"""

STALE_OPEN_PULL_REQUESTS_SQL = f"""
select pr_number, author_id, is_draft, is_bot, created_at,
       date_sub('day', created_at, timestamp '2026-07-15') as age_days
from ({STG_GITHUB_PULL_REQUESTS_SQL})
where closed_at is null and merged_at is null and created_at < timestamp '2026-06-15'
"""

FIRST_PR_OUTCOMES_SQL = f"""
with f as (select * from ({FACT_PULL_REQUESTS_SQL})
           where not is_bot and author_id is not null and created_at is not null),
r as (select *, row_number() over (partition by author_id
                                   order by created_at, pr_number is null, pr_number, is_merged) as rn from f)
select date_trunc('quarter', created_at) as quarter, count(*)::bigint as first_prs,
       (count(*) filter (where is_merged))::bigint as first_prs_merged,
       (count(*) filter (where is_merged))::double / count(*) as first_pr_merge_rate
from r where rn = 1 and date_trunc('quarter', created_at) {IN_MONTHS}
group by 1
"""


def _agreed_sql(c: str) -> str:
    return f"case when min({c}) is not distinct from max({c}) and count({c}) = count(*) then max({c}) end"


MERGED_PR_LINKS_SQL = f"""
with c as (
  select commit_sha, {_agreed_sql("author_id")} as merger_id, {_agreed_sql("is_merge_commit")} as imc,
         {_agreed_sql("authored_at")} as authored_at
  from ({STG_GITHUB_COMMITS_SQL}) where commit_sha is not null group by 1
),
p as (select * from ({STG_GITHUB_PULL_REQUESTS_SQL}) where merged_at is not null)
select p.pr_number, p.author_id, p.merge_commit_sha, c.commit_sha is not null as commit_found, c.merger_id,
       case when c.imc then 'merge' when not c.imc then 'squash' end as merge_kind,
       date_sub('hour', p.merged_at, c.authored_at) as landed_gap_hours, p.merged_at
from p left join c on p.merge_commit_sha = c.commit_sha
"""

MERGED_PR_COMMIT_LINKS_SQL = f"""
select pr_number, author_id, merge_commit_sha, commit_found, merger_id, merge_kind, landed_gap_hours
from ({MERGED_PR_LINKS_SQL})
"""

MERGES_PER_MERGER_QUARTERLY_SQL = f"""
select date_trunc('quarter', merged_at) as quarter, merger_id, count(*)::bigint as merged_prs,
       count(distinct author_id)::bigint as distinct_authors,
       (count(*) filter (where author_id = merger_id))::bigint as self_merges
from ({MERGED_PR_LINKS_SQL})
where merge_kind = 'merge' and merger_id is not null
  and merged_at >= timestamp '2023-01-01' and merged_at < timestamp '2026-07-01'
group by 1, 2
"""

COMMIT_ACTIVITY_MONTHLY_SQL = f"""
select date_trunc('month', authored_at) as month, count(*)::bigint as commits,
       (count(*) filter (where is_merge_commit))::bigint as merge_commits,
       (count(*) filter (where is_bot))::bigint as bot_commits,
       count(distinct author_id)::bigint as distinct_authors,
       (count(*) filter (where author_id is null))::bigint as unlinked_commits
from ({STG_GITHUB_COMMITS_SQL}) where date_trunc('month', authored_at) {IN_MONTHS}
group by 1
"""

WEEKDAY_HOUR_COMMIT_ACTIVITY_SQL = f"""
with g as (select w, h from range(1, 8) t(w), range(0, 24) s(h)),
c as (
  select isodow(authored_at) as w, hour(authored_at) as h, count(*) as commits,
         count(distinct author_id) as da, count(*) filter (where is_bot) as bc
  from ({STG_GITHUB_COMMITS_SQL}) where authored_at is not null group by 1, 2
)
select g.w::int as weekday, g.h::int as hour, coalesce(commits, 0)::bigint as commits,
       coalesce(da, 0)::bigint as distinct_authors, coalesce(bc, 0)::bigint as bot_commits
from g left join c on c.w = g.w and c.h = g.h
"""

NEW_CONTRIBUTORS_MONTHLY_SQL = f"""
select date_trunc('month', first_contribution_at) as month, count(*)::bigint as new_contributors,
       (count(*) filter (where not is_bot))::bigint as new_humans,
       (count(*) filter (where is_bot))::bigint as new_bots
from ({DIM_CONTRIBUTORS_SQL}) where date_trunc('month', first_contribution_at) {IN_MONTHS}
group by 1
"""

CONTRIBUTOR_RETENTION_QUARTERLY_SQL = f"""
with d as ({DIM_CONTRIBUTORS_SQL}),
c as (select distinct author_id, date_trunc('quarter', contribution_at) as q from ({CONTRIBUTIONS_SQL})
      where author_id is not null and contribution_at is not null),
co as (select author_id, date_trunc('quarter', first_contribution_at) as cq from d
       where date_trunc('quarter', first_contribution_at) {IN_MONTHS}),
sizes as (select cq, count(*) as size from co group by cq),
g as (select cq, size, unnest(generate_series(cq, timestamp '2026-04-01', interval 3 month)) as q from sizes)
select g.cq as cohort_quarter, g.q as quarter, (date_diff('month', g.cq, g.q) // 3)::int as quarter_index,
       g.size::bigint as cohort_size,
       (select count(*) from co join c using (author_id) where co.cq = g.cq and c.q = g.q)::bigint as active_authors
from g
"""

ROLLING_90D_ACTIVE_CONTRIBUTORS_SQL = f"""
with c as (select distinct author_id, cast(contribution_at as date) as d from ({CONTRIBUTIONS_SQL})
           where author_id is not null and contribution_at is not null),
h as (select author_id, not coalesce(is_bot, true) as human from ({DIM_CONTRIBUTORS_SQL})),
days as (select cast(unnest(generate_series(date '2023-01-01', date '2026-07-14', interval 1 day)) as date) as day)
select day, count(distinct c.author_id)::bigint as active_contributors,
       count(distinct case when h.human then c.author_id end)::bigint as active_humans
from days left join c on c.d between day - 89 and day left join h on h.author_id = c.author_id
group by day
"""

TIME_TO_FIRST_MERGE_SQL = f"""
with d as ({DIM_CONTRIBUTORS_SQL}),
m as (select author_id, min(merged_at) as fm from ({FACT_PULL_REQUESTS_SQL}) where is_merged group by 1)
select d.author_id, d.first_contribution_at, m.fm as first_merged_at,
       date_sub('hour', d.first_contribution_at, m.fm) as hours_to_first_merge
from d left join m on m.author_id = d.author_id where not d.is_bot
"""

BOT_SHARE_MONTHLY_SQL = f"""
with cal as ({MONTHS_SQL}),
p as (select date_trunc('month', created_at) as m, count(*) as n, count(*) filter (where is_bot) as b
      from ({STG_GITHUB_PULL_REQUESTS_SQL}) group by 1),
i as (select date_trunc('month', created_at) as m, count(*) as n, count(*) filter (where is_bot) as b
      from ({STG_GITHUB_ISSUES_SQL}) group by 1),
c as (select date_trunc('month', authored_at) as m, count(*) as n, count(*) filter (where is_bot) as b
      from ({STG_GITHUB_COMMITS_SQL}) group by 1),
j as (
  select cal.month, coalesce(p.n, 0)::bigint as prs, coalesce(p.b, 0)::bigint as bot_prs,
         coalesce(i.n, 0)::bigint as issues, coalesce(i.b, 0)::bigint as bot_issues,
         coalesce(c.n, 0)::bigint as commits, coalesce(c.b, 0)::bigint as bot_commits
  from cal left join p on p.m = cal.month left join i on i.m = cal.month left join c on c.m = cal.month
)
select *, (bot_prs + bot_issues + bot_commits)::double / nullif(prs + issues + commits, 0) as bot_share from j
"""

ISSUE_RESOLUTION_BY_LABEL_SQL = f"""
with l as ({LABELLED_ISSUES_SQL}),
b as (select label, count(*) as issues, count(*) filter (where closed_at is not null) as closed_issues,
             avg(resolution_time_hours) filter (where closed_at is not null) as avg_resolution_hours
      from l group by 1),
r as (select label, resolution_time_hours as x,
             row_number() over (partition by label order by resolution_time_hours) as rn,
             count(*) over (partition by label) as n
      from l where closed_at is not null and resolution_time_hours is not null),
m as (select label, min(x) filter (where rn * 2 >= n) as med from r group by 1)
select b.label, b.issues::bigint as issues, b.closed_issues::bigint as closed_issues, b.avg_resolution_hours,
       m.med::bigint as median_resolution_hours
from b left join m on m.label = b.label
"""

LABEL_COOCCURRENCE_SQL = f"""
with l as (select distinct record_id, label from ({LABELLED_ISSUES_SQL})),
p as (select a.label as label_a, b.label as label_b, count(*) as issues
      from l a join l b on a.record_id = b.record_id and a.label < b.label group by 1, 2),
n as (select label, count(*) as n from l group by 1)
select label_a, label_b, issues::bigint as issues, issues::double / (na.n + nb.n - issues) as jaccard
from p join n na on na.label = p.label_a join n nb on nb.label = p.label_b
"""

ACTIVITIES_SQL = f"""
select author_id, author_login, is_bot, contribution_at, source from ({CONTRIBUTIONS_SQL})
union all
select author_id, author_login, is_bot, created_at as contribution_at, 'issue' as source from ({STG_GITHUB_ISSUES_SQL})
"""

DIM_USERS_SQL = f"""
with a as (select * from ({ACTIVITIES_SQL}) where author_id is not null),
l as (select author_id, author_login from a
      qualify row_number() over (partition by author_id
                                 order by contribution_at desc nulls last, author_login desc nulls last) = 1),
g as (select author_id, bool_or(is_bot) as is_bot, min(contribution_at) as f, max(contribution_at) as t,
             count(*) filter (where source <> 'issue') = 0 as io
      from a group by 1)
select g.author_id, l.author_login, g.is_bot, g.f as first_activity_at, g.t as last_activity_at, g.io as issue_only
from g join l on l.author_id = g.author_id
"""

LOGIN_HISTORY_SQL = f"""
with a as (select * from ({ACTIVITIES_SQL}) where author_id is not null and author_login is not null),
p as (select author_id, author_login, min(contribution_at) as first_seen_at, max(contribution_at) as last_seen_at,
             count(*)::bigint as sightings from a group by 1, 2)
select * from p where author_id in (select author_id from p group by 1 having count(*) >= 2)
"""
