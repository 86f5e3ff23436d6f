"""Jobs without a SQL statement of their result: approximate reports within
their bounds, graph results against brute force, models against held-out
data, and incremental staging against the full rebuild."""

import collections
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse import jobs
from forgepulse.plans import learn
from forgepulse.plans.contributors import contributions
from tests.compare import normalize


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    t = jobs._Typed(spark, folder)
    from forgepulse.plans.contributors import contributions

    exact = (
        contributions(t.commits, t.prs)
        .groupBy(F.date_trunc("month", "contribution_at").alias("month"))
        .agg(F.count_distinct("author_id").alias("exact"))
    )
    got = jobs.approx_distinct_contributors_monthly(spark, folder).join(exact, "month").collect()
    assert got
    for r in got:
        assert abs(r["contributors_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_within_rank_error(spark, folder):
    exact = {r["month"]: r for r in jobs.pr_cycle_time_percentiles_monthly(spark, folder).collect()}
    from forgepulse.plans.analytics import eligible_cycle_times

    values = collections.defaultdict(list)
    for r in eligible_cycle_times(jobs._Typed(spark, folder).fact_prs(), jobs.DEFAULT).collect():
        values[r["month"]].append(r["cycle_time_hours"])
    for r in jobs.approx_cycle_time_quantiles_monthly(spark, folder).collect():
        vals = sorted(values[r["month"]])
        n = len(vals)
        assert r["merged_prs"] == n == exact[r["month"]]["merged_prs"]
        for p, got in ((0.5, r["p50_hours_approx"]), (0.9, r["p90_hours_approx"])):
            target = int(np.ceil(p * n))
            slack = max(1, int(0.01 * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= slack


def test_heavy_hitters_meet_their_bounds(spark, folder):
    stg = jobs.stg_github_commits(spark, folder).filter("author_id is not null and authored_at is not null")
    counts = collections.Counter((r["y"], r["author_id"]) for r in stg.select(F.year("authored_at").alias("y"), "author_id").collect())
    totals = collections.Counter()
    for (y, _), c in counts.items():
        totals[y] += c
    got = {(r["year"], r["author_id"]): r["commits_estimate"] for r in jobs.approx_top_committers(spark, folder).collect()}
    for (y, a), c in counts.items():
        if c >= 0.01 * totals[y]:
            assert (y, a) in got
        if c < 0.009 * totals[y]:
            assert (y, a) not in got
    for (y, a), est in got.items():
        assert abs(est - counts[(y, a)]) <= 0.001 * totals[y]


def _links(spark, folder):
    rows = jobs.merged_pr_commit_links(spark, folder).collect()
    return [(r["author_id"], r["merger_id"]) for r in rows if r["author_id"] and r["merger_id"] and r["author_id"] != r["merger_id"]]


def test_components_match_union_find(spark, folder):
    edges = _links(spark, folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = sorted((x, min(g), len(g)) for g in groups.values() for x in g)
    got = sorted(tuple(r) for r in jobs.merge_network_components(spark, folder).collect())
    assert got == want


def test_pagerank_is_the_fixed_point(spark, folder):
    edges = collections.Counter(_links(spark, folder))
    nodes = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = collections.Counter()
    for (a, b), w in edges.items():
        out[a] += w
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w / out[a]
    for x in nodes:
        if out[x] == 0:
            m[:, idx[x]] = 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["author_id"]: r["rank"] for r in jobs.maintainer_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - want[idx[x]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_merge_model_beats_chance_on_held_out_prs(spark, data_root):
    for scale in ("sf0.01", "odd"):
        rows = jobs.pr_merge_likelihood(spark, f"{data_root}/{scale}").collect()
        pos = [r["merge_probability"] for r in rows if r["merged"]]
        neg = [r["merge_probability"] for r in rows if not r["merged"]]
        auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert auc >= 0.6
        assert all(0.0 <= r["merge_probability"] <= 1.0 for r in rows)


@pytest.mark.parametrize("name", ["commits", "pull_requests", "issues"])
def test_upsert_equals_full_rebuild(spark, data_root, name):
    folder = f"{data_root}/odd"
    got = normalize([tuple(r) for r in getattr(jobs, f"upsert_stg_{name}")(spark, folder).collect()])
    want = normalize([tuple(r) for r in getattr(jobs, f"stg_github_{name}")(spark, folder).collect()])
    assert got == want


def test_staging_unchanged_by_compaction(spark, data_root):
    folder = f"{data_root}/odd"
    compacted = jobs.compact_raw_duplicates(spark, folder)
    from forgepulse.plans import staging

    part = compacted.filter("table_name = 'raw_pull_requests'").drop("table_name")
    got = normalize([tuple(r) for r in staging.stg_github_pull_requests(part).collect()])
    want = normalize([tuple(r) for r in jobs.stg_github_pull_requests(spark, folder).collect()])
    assert got == want


def test_commit_generations_match_topological_order(spark, data_root):
    from forgepulse.plans.commit_graph import commit_edges

    folder = f"{data_root}/odd"
    raw = spark.read.parquet(f"{folder}/raw_commits.parquet")
    nodes, edges = commit_edges(raw)
    ids = [r["id"] for r in nodes.collect()]
    parents = collections.defaultdict(set)
    children = collections.defaultdict(set)
    for r in edges.collect():
        parents[r["child"]].add(r["parent"])
        children[r["parent"]].add(r["child"])
    waiting = {n: len(parents[n]) for n in ids}
    level = {n: 1 for n in ids if waiting[n] == 0}
    frontier = list(level)
    while frontier:
        nxt = []
        for n in frontier:
            for c in children[n]:
                waiting[c] -= 1
                level[c] = max(level.get(c, 0), level[n] + 1)
                if waiting[c] == 0:
                    nxt.append(c)
        frontier = nxt
    want = sorted((n, len(parents[n]), level[n] if waiting[n] == 0 else None) for n in ids)
    got = sorted(tuple(r) for r in jobs.commit_generation_numbers(spark, folder).collect())
    assert got == want


def test_generation_levels_on_a_tiny_graph_with_a_cycle(spark):
    from forgepulse.operators.graph import dag_levels

    # made-up graph: a diamond a <- b, a <- c, {b, c} <- d; a chain d <- e;
    # a cycle x <- y <- x with z hanging below it
    nodes = spark.createDataFrame([(n,) for n in "abcdexyz"], "id string")
    edges = spark.createDataFrame(
        [("b", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("e", "d"), ("y", "x"), ("x", "y"), ("z", "y")],
        "child string, parent string",
    )
    got = {r["id"]: r["level"] for r in dag_levels(nodes, edges).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 3, "e": 4, "x": None, "y": None, "z": None}


def test_settled_vertices_leave_the_rounds(spark, monkeypatch):
    from forgepulse.operators import graph

    stored, write = [], graph.materialize

    def counted(df, kind):
        out = write(df, kind)
        stored.append(out.count() if kind == "levels-state" else 0)
        return out

    monkeypatch.setattr(graph, "materialize", counted)
    # made-up graph: a chain of 20 vertices, and 500 without links
    nodes = spark.range(520).select(F.concat(F.lit("n"), "id").alias("id"))
    edges = spark.range(1, 20).select(F.concat(F.lit("n"), "id").alias("child"), F.concat(F.lit("n"), F.col("id") - 1).alias("parent"))
    got = {r["id"]: r["level"] for r in graph.dag_levels(nodes, edges).collect()}
    assert got == {f"n{i}": i + 1 if i < 20 else 1 for i in range(520)}
    assert sum(stored) < 2 * 520


def test_components_of_long_paths_and_hubs(spark):
    from forgepulse.operators.graph import connected_components

    path = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)] + [(2000, 2000)]
    got = connected_components(spark.createDataFrame(path + hub, "src long, dst long")).collect()
    sizes = {(r["component"], r["size"]) for r in got}
    assert sizes == {(0, 301), (1000, 200), (2000, 1)} and len(got) == 502


def test_label_suggestions_beat_the_majority_label_on_held_out_issues(spark, data_root):
    from forgepulse.plans import learn
    from forgepulse.plans.analytics import issue_labels

    raw = spark.read.parquet(f"{data_root}/sf0.1/raw_issues.parquet")
    out = learn.issue_label_suggestion(raw, holdout=0.3).filter("held_out and rank = 1").collect()
    truth = collections.defaultdict(set)
    for r in issue_labels(learn.issue_texts(raw).select("record_id", "labels")).collect():
        truth[r["record_id"]].add(r["label"])
    hits = sum(r["suggested_label"] in truth[r["record_id"]] for r in out)
    counts = collections.Counter(label for labels in truth.values() for label in labels)
    majority = counts.most_common(1)[0][0]
    baseline = sum(majority in truth[r["record_id"]] for r in out)
    assert len(out) > 50
    assert hits > baseline


def test_automated_accounts_are_found_among_held_out_ones(spark):
    # made-up accounts: every fifth commits at any hour of any day, the others on working days from 9 to 17
    accounts = spark.range(300).select(F.col("id").cast("string").alias("author_id"), (F.col("id") % 5 == 0).alias("bot"))
    events = accounts.join(spark.range(40).withColumnRenamed("id", "n")).withColumn("draw", F.abs(F.xxhash64("author_id", "n")))
    day = F.when(F.col("bot"), F.col("draw") % 28).otherwise(F.col("draw") % 4 * 7 + F.col("draw").bitwiseAND(1023) % 5)
    hour = F.when(F.col("bot"), F.shiftright("draw", 12) % 24).otherwise(9 + F.shiftright("draw", 12) % 8)
    at = F.timestamp_seconds(F.lit(1704067200) + day * 86400 + hour * 3600)  # from Monday, 1 January 2024
    commits = events.select("author_id", at.alias("authored_at"), F.lit(False).alias("is_merge_commit"))
    pulls = commits.limit(0).select("author_id", F.col("authored_at").alias("created_at"), F.col("authored_at").alias("merged_at"), F.lit(False).alias("is_draft"))
    types = accounts.select("author_id", F.when(F.col("author_id") != "7", F.col("bot")).alias("declared_bot"))
    dim = accounts.select("author_id", F.concat(F.lit("user"), "author_id").alias("author_login"), F.lit(False).alias("is_bot"))
    scored = learn.bot_account_classifier(commits, pulls, pulls, types, dim).collect()
    held = [r for r in scored if r["held_out"] and r["declared_bot"] is not None]
    bots = [r for r in held if r["declared_bot"]]
    assert len(scored) == 300 and len(bots) > 8
    assert sum(r["predicted_bot"] for r in bots) >= 0.9 * len(bots)
    assert sum(r["predicted_bot"] == r["declared_bot"] for r in held) >= 0.95 * len(held)


def test_silence_is_foreseen_from_the_past_alone(spark, folder):
    t = jobs._Typed(spark, folder)
    at, end = jobs.CHURN_DATE, date(2026, 7, 1)
    rows = {r["author_id"]: r for r in jobs.contributor_churn_risk(spark, folder).collect()}
    days = collections.defaultdict(set)
    for r in contributions(t.commits, t.prs).select("author_id", F.to_date("contribution_at").alias("day")).dropna().collect():
        days[r["author_id"]].add(r["day"])
    people = {r["author_id"] for r in t.dim().filter("not is_bot").collect()}
    active = {a for a in people if any(date(2026, 1, 1) <= d < at for d in days[a])}
    assert {a: r["silent"] for a, r in rows.items()} == {a: not any(at <= d < end for d in days[a]) for a in active}

    chance = {quiet: [r["silence_probability"] for r in rows.values() if r["silent"] == quiet] for quiet in (True, False)}
    pairs = [(p > q) + 0.5 * (p == q) for p in chance[True] for q in chance[False]]
    assert min(map(len, chance.values())) < 40 or sum(pairs) / len(pairs) >= 0.7

    before = [t.commits.filter(F.col("authored_at") < F.lit(at)), *(x.filter(F.col("created_at") < F.lit(at)) for x in (t.prs, t.issues))]
    cut = learn.contributor_churn_risk(*before, t.dim(), at).collect()
    assert {r["author_id"]: r["silence_probability"] for r in cut} == pytest.approx({a: r["silence_probability"] for a, r in rows.items()}, abs=1e-6)


def test_silence_without_a_past(spark):
    # made-up accounts: one active for the first time, one automated
    commits = spark.createDataFrame([("a", "2026-03-05"), ("b", "2026-03-06")], "author_id string, day string")
    commits = commits.select("author_id", F.col("day").cast("timestamp").alias("authored_at"))
    none = spark.createDataFrame([], "author_id string, created_at timestamp, merged_at timestamp, closed_at timestamp")
    dim = spark.createDataFrame([("a", False), ("b", True)], "author_id string, is_bot boolean")
    found = learn.contributor_churn_risk(commits, none, none, dim, date(2026, 4, 1)).collect()
    assert [tuple(r) for r in found] == [("a", True, 0.5)]
