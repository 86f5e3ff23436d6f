"""Hand-built cases for the rules that are easy to get subtly wrong.

All rows here are made up for the tests: invented ids, logins and times.
"""

import datetime as dt
import json


from forgepulse import schemas
from forgepulse.plans import facts, staging


def _raw(spark, rows):
    return spark.createDataFrame(
        [(rid, json.dumps(data), dt.datetime.fromisoformat(at), batch) for rid, data, at, batch in rows],
        schemas.RAW,
    )


def _pr(number, created, merged=None, login="alice", uid=1, kind="User", draft=False, **extra):
    out = {"id": 1000 + number, "number": number, "state": "closed" if merged else "open",
           "created_at": created, "updated_at": merged or created, "closed_at": merged, "merged_at": merged,
           "user": {"login": login, "id": uid, "type": kind} if login else None}
    if draft is not None:
        out["draft"] = draft
    out.update(extra)
    return out


def test_latest_snapshot_breaks_ties_on_batch_then_data(spark):
    rows = [
        ("1001", _pr(1, "2024-01-01T10:00:00Z", state_note="old"), "2024-01-02 02:00:00", "a"),
        ("1001", _pr(1, "2024-01-01T10:00:00Z", title="x"), "2024-01-03 02:00:00", "a"),
        ("1001", _pr(1, "2024-01-01T10:00:00Z", title="y"), "2024-01-03 02:00:00", "a"),
        ("1001", _pr(1, "2024-01-01T10:00:00Z", title="z"), "2024-01-03 02:00:00", "0"),
    ]
    raw = _raw(spark, rows)
    from forgepulse.operators.snapshots import latest_snapshot

    winner = json.loads(latest_snapshot(raw).collect()[0]["data"])
    assert winner["title"] == "y"


def test_hours_truncate_toward_zero_and_keep_negatives(spark):
    rows = [
        ("1001", _pr(1, "2024-03-01T10:59:00Z", "2024-03-01T11:01:00Z"), "2024-03-02 02:00:00", "b"),
        ("1002", _pr(2, "2024-03-01T12:00:00Z", "2024-03-01T10:30:00Z"), "2024-03-02 02:00:00", "b"),
        ("1003", _pr(3, "2024-03-01T00:00:00Z"), "2024-03-02 02:00:00", "b"),
    ]
    f = facts.fact_pull_requests(staging.stg_github_pull_requests(_raw(spark, rows)))
    got = {r["pr_number"]: (r["is_merged"], r["cycle_time_hours"]) for r in f.collect()}
    assert got == {"1": (True, 0), "2": (True, -1), "3": (False, None)}


def test_bot_flag_is_three_valued_and_draft_can_be_unknown(spark):
    rows = [
        ("1001", _pr(1, "2024-01-01T00:00:00Z", login="Abbott", uid=5), "2024-01-02 02:00:00", "c"),
        ("1002", _pr(2, "2024-01-01T00:00:00Z", login="helper", uid=6, kind="Bot"), "2024-01-02 02:00:00", "c"),
        ("1003", _pr(3, "2024-01-01T00:00:00Z", login=None), "2024-01-02 02:00:00", "c"),
        ("1004", _pr(4, "2024-01-01T00:00:00Z", login="carol", uid=7, draft=None), "2024-01-02 02:00:00", "c"),
    ]
    stg = staging.stg_github_pull_requests(_raw(spark, rows))
    got = {r["pr_number"]: (r["is_bot"], r["is_draft"]) for r in stg.collect()}
    assert got == {"1": (True, False), "2": (True, False), "3": (None, False), "4": (False, None)}
