"""Learned models over project activity (Spark ML pipelines).

Author history features are built skew-safely: activity is first counted
per (author, day), and the running totals walk one row per author and
calendar day, so even an account with a third of all activity never puts
its rows into one window. A pull request sees only its author's activity
on earlier days.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import utc_instant
from forgepulse.operators.snapshots import latest_snapshot
from forgepulse.plans.analytics import issue_labels
from forgepulse.session import materialize


#: What is counted of a pull request, and the time from which it counts.
PULL_REQUEST_STEPS = {"prs": "created_at", "merged": "merged_at", "closed": "closed_at"}


ACTIVITY = ("prs", "merged", "closed", "commits", "issues")


def daily_activity(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Per (author, day): counts of what the author did on that day.

    A merge or a close counts from the day it happened, not from the day the pull
    request was opened.
    """
    day = F.to_date
    steps = F.array(*[
        F.struct(day(at).alias("day"), *[F.lit(int(at == own)).alias(n) for n, own in PULL_REQUEST_STEPS.items()])
        for at in PULL_REQUEST_STEPS.values()
    ])
    events = (
        stg_pull_requests.filter(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
        .select("author_id", F.inline(steps))
        .filter(F.col("day").isNotNull())
        .select("*", F.lit(0).alias("commits"), F.lit(0).alias("issues"))
        .unionByName(
            stg_commits.filter(F.col("author_id").isNotNull() & F.col("authored_at").isNotNull()).select(
                "author_id", day("authored_at").alias("day"), F.lit(0).alias("prs"), F.lit(0).alias("merged"),
                F.lit(0).alias("closed"), F.lit(1).alias("commits"), F.lit(0).alias("issues"))
        )
        .unionByName(
            stg_issues.filter(F.col("author_id").isNotNull() & F.col("created_at").isNotNull()).select(
                "author_id", day("created_at").alias("day"), F.lit(0).alias("prs"), F.lit(0).alias("merged"),
                F.lit(0).alias("closed"), F.lit(0).alias("commits"), F.lit(1).alias("issues"))
        )
    )
    return events.groupBy("author_id", "day").agg(*[F.sum(c).alias(c) for c in ACTIVITY])


def author_history(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Per (author, day): counts of that author's activity on all earlier days."""
    before = Window.partitionBy("author_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily_activity(stg_commits, stg_pull_requests, stg_issues).select(
        "author_id", "day",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"prior_{c}") for c in ACTIVITY],
    )


MERGE_FEATURES = [
    "log_prior_prs", "prior_merge_rate", "log_prior_commits", "log_prior_issues",
    "is_bot_f", "hour_sin", "hour_cos", "weekend", "first_pr",
]


def merge_features(stg_pull_requests: DataFrame, history: DataFrame) -> DataFrame:
    """Features of each pull request known at its creation (no outcome fields)."""
    prs = stg_pull_requests.select(
        "pr_number", "author_id", "is_bot", "created_at", "closed_at", "merged_at",
        F.to_date("created_at").alias("day"),
    )
    j = prs.join(history, ["author_id", "day"], "left")
    zero = F.lit(0)
    hour = F.hour("created_at") * (2 * 3.141592653589793 / 24)
    return j.select(
        "pr_number", "author_id", "created_at", "closed_at",
        F.col("merged_at").isNotNull().alias("merged"),
        F.log1p(F.coalesce("prior_prs", zero)).alias("log_prior_prs"),
        ((F.coalesce("prior_merged", zero) + 1) / (F.coalesce("prior_prs", zero) + 2)).alias("prior_merge_rate"),
        ((F.coalesce("prior_merged", zero) + 1) / (F.coalesce("prior_closed", zero) + 2)).alias("prior_closed_merge_rate"),
        F.log1p(F.coalesce("prior_closed", zero)).alias("log_prior_closed"),
        F.log1p(F.coalesce("prior_commits", zero)).alias("log_prior_commits"),
        F.log1p(F.coalesce("prior_issues", zero)).alias("log_prior_issues"),
        F.coalesce(F.col("is_bot").cast("double"), F.lit(0.5)).alias("is_bot_f"),
        F.sin(hour).alias("hour_sin"),
        F.cos(hour).alias("hour_cos"),
        (F.weekday("created_at") >= 5).cast("double").alias("weekend"),
        (F.coalesce("prior_prs", zero) == 0).cast("double").alias("first_pr"),
    )


def pr_merge_likelihood(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame,
    split: str, as_of: str,
) -> DataFrame:
    """Train on closed pull requests created before ``split``; score those created
    from ``split`` up to ``as_of`` with a merge probability."""
    feats = merge_features(stg_pull_requests, author_history(stg_commits, stg_pull_requests, stg_issues))
    closed = materialize(
        feats.filter(F.col("closed_at").isNotNull() & F.col("created_at").isNotNull()).withColumn(
            "label", F.col("merged").cast("double")
        ),
        "merge-features",
    )
    cut, end = utc_instant(split), utc_instant(as_of)
    train = closed.filter(F.col("created_at") < cut)
    test = closed.filter((F.col("created_at") >= cut) & (F.col("created_at") < end))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=MERGE_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(
        "pr_number", "author_id", "merged", vector_to_array("probability")[1].alias("merge_probability")
    )


# ------------------------------------------------------------ silent contributors

#: Months before a date over which an author's contributions are counted.
RECENT_MONTHS = (1, 2, 3, 6, 12)
SILENCE_FEATURES = [
    *[f"{what}_{m}" for m in RECENT_MONTHS for what in ("contributions", "days")],
    "contributions_ever", "days_since_last", "days_since_first", "issues_ever", "merged_ever",
]


def silence_features(daily: DataFrame, dates: list[str], months: int) -> DataFrame:
    """What was known on each date of the authors then active, and whether they fell silent afterwards.

    An author is active with a contribution in the ``months`` before the date, and
    silent with none in the ``months`` from it on. ``daily`` has a row per author
    and day, so an author's rows for a date are at most the days of the project.
    """
    when = F.explode(F.array(*[F.lit(d).cast("date") for d in dates]))
    rows = daily.withColumn("n", F.col("commits") + F.col("prs")).withColumn("at", when)
    contributed, past = F.col("n") > 0, F.col("day") < F.col("at")

    def logged(value, condition=past):
        return F.log1p(F.sum(F.when(condition, value).otherwise(0)))

    recent = []
    for m in RECENT_MONTHS:
        within = past & (F.col("day") >= F.add_months("at", -m))
        recent += [logged(F.col("n"), within).alias(f"contributions_{m}"), logged(1, within & contributed).alias(f"days_{m}")]
    own_day = F.when(past & contributed, F.col("day"))
    active = past & contributed & (F.col("day") >= F.add_months("at", -months))
    later = ~past & contributed & (F.col("day") < F.add_months("at", months))
    known = rows.groupBy("author_id", "at").agg(
        F.max(active).alias("active"), (~F.max(later)).alias("silent"), *recent,
        logged(F.col("n")).alias("contributions_ever"), logged(F.col("issues")).alias("issues_ever"), logged(F.col("merged")).alias("merged_ever"),
        F.log1p(F.datediff("at", F.max(own_day))).alias("days_since_last"), F.log1p(F.datediff("at", F.min(own_day))).alias("days_since_first"),
    )
    return known.filter("active").drop("active")


def contributor_churn_risk(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame, dim: DataFrame,
    at: date, months: int = 3, lessons: int = 24,
) -> DataFrame:
    """Chance that each human contributor active before ``at`` makes no contribution in the ``months`` after it.

    The model learns from the same question asked at up to ``lessons`` earlier
    month starts, the last one ``months`` before ``at``, so nothing dated ``at`` or
    later reaches it. Without any earlier active author every chance is 0.5.
    """
    firsts = [at.year * 12 + at.month - 1 - months - k for k in range(lessons)]
    earlier = [f"{m // 12:04d}-{m % 12 + 1:02d}-01" for m in firsts]
    people = dim.filter(~F.col("is_bot")).select("author_id")
    daily = daily_activity(stg_commits, stg_pull_requests, stg_issues).join(people, "author_id", "left_semi")
    known = materialize(silence_features(daily, [at.isoformat(), *earlier], months), "silence-features")
    asked, taught = known.filter(F.col("at") == F.lit(at)), known.filter(F.col("at") < F.lit(at))
    if taught.isEmpty():
        return asked.select("author_id", "silent", F.lit(0.5).alias("silence_probability"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SILENCE_FEATURES, outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(taught.withColumn("label", F.col("silent").cast("double")))
    return model.transform(asked).select("author_id", "silent", vector_to_array("probability")[1].alias("silence_probability"))


# ------------------------------------------------------------ bot accounts

BOT_FEATURES = [
    "log_commits", "log_prs", "log_issues", "night_share", "weekend_share", "hour_spread",
    "merge_rate", "mean_cycle_hours", "draft_share", "merge_commit_share", "active_days_ratio",
]


def account_types(raw_commits: DataFrame, raw_pull_requests: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Declared account type per author id (true when any snapshot says 'Bot')."""
    acct = "struct<login:string,id:string,type:string>"
    parts = [
        latest_snapshot(raw_commits).select(F.from_json(F.get_json_object("data", "$.author"), acct).alias("a")),
        latest_snapshot(raw_pull_requests).select(F.from_json(F.get_json_object("data", "$.user"), acct).alias("a")),
        latest_snapshot(raw_issues).select(F.from_json(F.get_json_object("data", "$.user"), acct).alias("a")),
    ]
    pooled = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("a.id").isNotNull())
    return pooled.groupBy(F.col("a.id").alias("author_id")).agg(
        F.max(F.col("a.type") == "Bot").alias("declared_bot")
    )


def account_behaviour(stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Behavioural features per author: volume, timing regularity and review outcomes."""
    c = stg_commits.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.avg(((F.hour("authored_at") < 6) | (F.hour("authored_at") >= 22)).cast("double")).alias("night_share"),
        F.avg((F.weekday("authored_at") >= 5).cast("double")).alias("weekend_share"),
        F.stddev_pop(F.hour("authored_at")).alias("hour_spread"),
        F.avg(F.col("is_merge_commit").cast("double")).alias("merge_commit_share"),
        F.count_distinct(F.to_date("authored_at")).alias("active_days"),
        F.min("authored_at").alias("c_first"), F.max("authored_at").alias("c_last"),
    )
    p = stg_pull_requests.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("prs"),
        F.avg(F.col("merged_at").isNotNull().cast("double")).alias("merge_rate"),
        F.avg(F.timestamp_diff("HOUR", F.col("created_at"), F.col("merged_at"))).alias("mean_cycle_hours"),
        F.avg(F.col("is_draft").cast("double")).alias("draft_share"),
    )
    i = stg_issues.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("issues"))
    j = c.join(p, "author_id", "full").join(i, "author_id", "full")
    span_days = F.greatest(F.datediff("c_last", "c_first") + 1, F.lit(1))
    return j.select(
        "author_id",
        F.log1p(F.coalesce("commits", F.lit(0))).alias("log_commits"),
        F.log1p(F.coalesce("prs", F.lit(0))).alias("log_prs"),
        F.log1p(F.coalesce("issues", F.lit(0))).alias("log_issues"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.coalesce("weekend_share", F.lit(0.0)).alias("weekend_share"),
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
        F.coalesce("merge_rate", F.lit(0.0)).alias("merge_rate"),
        F.coalesce(F.log1p(F.greatest(F.col("mean_cycle_hours"), F.lit(0.0))), F.lit(0.0)).alias("mean_cycle_hours"),
        F.coalesce("draft_share", F.lit(0.0)).alias("draft_share"),
        F.coalesce("merge_commit_share", F.lit(0.0)).alias("merge_commit_share"),
        F.coalesce(F.col("active_days") / span_days, F.lit(0.0)).alias("active_days_ratio"),
    )


def bot_account_classifier(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame, types: DataFrame,
    dim: DataFrame, holdout_share: int = 30,
) -> DataFrame:
    """Score every account's probability of being automated from behaviour alone.

    The declared account type is the label; accounts are split into train
    and held-out sets by a hash of their id. The login-substring heuristic
    is reported next to the learned score for comparison.
    """
    feats = account_behaviour(stg_commits, stg_pull_requests, stg_issues).join(types, "author_id")
    feats = materialize(
        feats.withColumn("label", F.col("declared_bot").cast("double")).withColumn(
            "held_out", F.abs(F.xxhash64("author_id")) % 100 < holdout_share
        ),
        "account-features",
    )
    known = feats.filter(~F.col("held_out") & F.col("label").isNotNull())
    # bots are few among accounts, so both classes weigh the same
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1.0, 1.0 / sizes.get(1.0, 1)).otherwise(1.0 / sizes.get(0.0, 1))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=BOT_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.01, weightCol="weight"),
        ]
    ).fit(known.withColumn("weight", weight * sum(sizes.values()) / 2))
    scored = model.transform(feats)
    heur = dim.select("author_id", "author_login", F.col("is_bot").alias("login_rule_bot"))
    return scored.join(heur, "author_id", "left").select(
        "author_id", "author_login", "declared_bot", "held_out",
        vector_to_array("probability")[1].alias("bot_probability"),
        (vector_to_array("probability")[1] >= 0.5).alias("predicted_bot"),
        "login_rule_bot",
    )


# ------------------------------------------------------------ issue labels


def issue_texts(raw_issues: DataFrame) -> DataFrame:
    """record_id, title + body text and labels JSON of each latest issue snapshot."""
    text_schema = "struct<title:string,body:string,labels:string,number:string>"
    latest = latest_snapshot(raw_issues).select("record_id", F.from_json("data", text_schema).alias("p"))
    return latest.select(
        "record_id",
        F.col("p.number").alias("issue_number"),
        F.concat_ws("\n", F.col("p.title"), F.col("p.body")).alias("text"),
        F.col("p.labels").alias("labels"),
    )


def issue_label_suggestion(
    raw_issues: DataFrame, min_issues: int = 5, threshold: float = 0.5, holdout: float = 0.0
) -> DataFrame:
    """Suggest normalised labels for unlabelled issues from their full title and body.

    Text is featurised once (tokens, stop words removed, hashed term
    frequencies, IDF). Every (labelled issue, label) pair is one training
    row of a single multinomial Naive Bayes model over the labels seen on at
    least ``min_issues`` issues, fitted in one pass. Each unlabelled issue
    gets its most probable label, plus any other label whose probability is
    at least ``threshold``. With ``holdout`` > 0 that share of labelled
    issues (chosen by a hash of the record id) is kept out of training and
    scored as well, flagged ``held_out``, to measure accuracy.
    """
    texts = materialize(issue_texts(raw_issues), "issue-texts")
    labelled = materialize(issue_labels(texts.select("record_id", "labels")).select("record_id", "label"), "issue-labels")
    featurize = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        ]
    ).fit(texts)
    vec = materialize(featurize.transform(texts).select("record_id", "issue_number", "features"), "issue-vectors")
    common = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_issues)
    held = F.abs(F.xxhash64("record_id")) % 1000 < int(holdout * 1000)
    pairs = labelled.join(common.select("label"), "label", "left_semi").filter(~held)
    train = vec.join(pairs, "record_id")
    unlabelled = vec.join(labelled.select("record_id"), "record_id", "left_anti").withColumn("held_out", F.lit(False))
    if holdout > 0:
        unlabelled = unlabelled.unionByName(
            vec.join(labelled.select("record_id").distinct(), "record_id", "left_semi").filter(held)
            .withColumn("held_out", F.lit(True))
        )
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    model = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0).fit(
        indexer.transform(train)
    )
    names = F.array(*[F.lit(x) for x in indexer.labelsArray[0]])
    # labels are ranked inside the row: best first, ties by name
    scores = F.zip_with(
        vector_to_array("probability"), names, lambda p, name: F.struct((-p).alias("minus"), name.alias("label"))
    )
    ranked = model.transform(unlabelled).withColumn("ranked", F.array_sort(scores))
    kept = F.filter("ranked", lambda s, i: (i == 0) | (s["minus"] <= -threshold))
    return ranked.select("record_id", "issue_number", "held_out", F.posexplode(kept).alias("i", "s")).select(
        "record_id", "issue_number", F.col("s.label").alias("suggested_label"), (-F.col("s.minus")).alias("score"),
        "held_out", (F.col("i") + 1).alias("rank"),
    )
