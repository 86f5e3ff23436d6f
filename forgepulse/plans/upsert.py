"""Incremental staging: typed rows of raw snapshots, merged by record.

The state keeps, per record_id, the typed staging row together with the
snapshot key (loaded_at, batch_id, data) it came from. New snapshots are typed
in the same form, each on its own, and of all rows of a record the one whose
key orders last stays. Records without new snapshots keep their row, and
merging the same snapshots twice changes nothing.

New rows are merged with those buckets of the state that hold their records (see
``streaming.state_stream``); the others are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgepulse.operators.snapshots import latest_snapshot

STATE_KEY = ["record_id", "loaded_at", "batch_id", "data"]


def typed_snapshots(raw: DataFrame, typed) -> DataFrame:
    """Every raw row in the form of the state: typed, with its snapshot key."""
    return typed(raw, keep=STATE_KEY)


def merge_snapshots(incoming: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The state after upserting new rows of the same form."""
    return latest_snapshot(incoming if state is None else state.unionByName(incoming))
