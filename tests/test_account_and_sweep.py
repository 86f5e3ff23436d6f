"""Erasing an account from all raw tables, and the bus factor at several thresholds."""

import json
from collections import Counter, defaultdict

from forgepulse import jobs
from forgepulse.sources.tables import RAW_TABLES
from tests.compare import normalize


def accounts(value):
    """The ids of all account objects in a JSON value."""
    if isinstance(value, dict):
        if "login" in value:
            yield str(value.get("id"))
        value = list(value.values())
    for inner in value if isinstance(value, list) else ():
        yield from accounts(inner)


def test_an_erased_account_is_gone_from_all_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    erased = jobs.erase_account(spark, folder).collect()
    held = 0
    for table in RAW_TABLES:
        before = spark.read.parquet(f"{folder}/{table}.parquet").collect()
        after = [r for r in erased if r["table_name"] == table]

        def others(rows):
            return Counter((r["record_id"], r["loaded_at"], r["batch_id"], *sorted(a for a in accounts(json.loads(r["data"])) if a != jobs.ERASED_ACCOUNT)) for r in rows)

        assert others(after) == others(before)
        assert not any(jobs.ERASED_ACCOUNT in accounts(json.loads(r["data"])) for r in after)
        held += sum(jobs.ERASED_ACCOUNT in accounts(json.loads(r["data"])) for r in before)
    assert held > 0
    # the models were built again without the account
    assert spark.table("marts.dim_contributors").filter(f"author_id = '{jobs.ERASED_ACCOUNT}'").count() == 0


def test_bus_factor_at_every_threshold(spark, data_root):
    folder = f"{data_root}/odd"
    merges = defaultdict(Counter)
    for r in jobs.fact_pull_requests(spark, folder).collect():
        if r["is_merged"] and r["is_draft"] is False and r["is_bot"] is False and "2023-01-01" <= str(r["merged_at"]) < "2026-07-01":
            merges[r["merged_at"].year, (r["merged_at"].month + 2) // 3][r["author_id"]] += r["pr_number"] is not None
    want = []
    for (year, quarter), authors in merges.items():
        total = sum(authors.values())
        for threshold in jobs.SWEEP_THRESHOLDS if total else ():
            running, needed = 0, 0
            for _, n in authors.most_common():
                running, needed = running + n, needed + 1
                if running / total >= threshold:
                    break
            want.append((year, quarter, threshold, needed))
    found = jobs.concentration_threshold_sweep(spark, folder).collect()
    assert normalize([(r["quarter"].year, (r["quarter"].month + 2) // 3, r["threshold"], r["contributors_needed"]) for r in found]) == normalize(want)
