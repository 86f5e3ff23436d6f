"""Work on whole JSON payloads, whatever fields they have: field inventory and erasure."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse import schemas


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def found_types(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text; all elements of a list share one path."""
    try:
        # objects come as tuples of pairs, so a repeated name keeps all its values
        whole = json.loads(text or "", object_pairs_hook=tuple, parse_constant=_not_json, parse_int=float)
    except ValueError:
        return {("$", "invalid")}
    found, open_values = set(), [("$", whole)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            kind = "object"
            open_values += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", element) for element in value]
        else:
            kind = {str: "string", bool: "boolean", float: "number", type(None): "null"}[type(value)]
        found.add((path, kind))
    return found


def payload_schema_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Every field and type in the stored payloads, with how many rows have it and when it was seen.

    Rows are summed up batch by batch before the shuffle, which then carries a
    row per field and batch, not per payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for text, at in zip(batch.column("data"), batch.column("at").to_pylist()):
                for field in found_types(text.as_py()):
                    rows = seen.setdefault(field, [0, at, at])
                    rows[0] += 1
                    if at is not None:
                        rows[1] = at if rows[1] is None else min(rows[1], at)
                        rows[2] = at if rows[2] is None else max(rows[2], at)
            rows = [(*field, *counts) for field, counts in seen.items()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["json_path", "json_type", "n", "first", "last"])

    out = None
    for name, raw in tables.items():
        fields = raw.select("data", F.unix_micros("loaded_at").alias("at")).mapInArrow(
            run, "json_path string, json_type string, n long, first long, last long"
        )
        part = fields.groupBy(F.lit(name).alias("table_name"), "json_path", "json_type").agg(
            F.sum("n").alias("rows_seen"),
            F.timestamp_micros(F.min("first")).alias("first_loaded_at"),
            F.timestamp_micros(F.max("last")).alias("last_loaded_at"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _is_account(value: Any, account: str) -> bool:
    """Whether a JSON value is the account object of ``account``, under any login."""
    if not isinstance(value, dict) or "login" not in value or isinstance(value.get("id"), bool):
        return False
    return str(value.get("id")) == account


def without_account(text: str | None, account: str) -> str | None:
    """A payload with every account object of one person, and their name and email in commits, set to null."""
    if text is None or (account not in text and "\\u" not in text):
        return text
    try:
        whole = {"payload": json.loads(text)}
    except ValueError:
        return text
    payload, changed = whole["payload"], False
    if isinstance(payload, dict) and isinstance(payload.get("commit"), dict):
        for role in ("author", "committer"):
            signed = payload["commit"].get(role)
            if _is_account(payload.get(role), account) and isinstance(signed, dict):
                signed.update({k: None for k in ("name", "email") if k in signed})
    open_values: list[Any] = [whole]
    while open_values:
        holder = open_values.pop()
        for key, value in list(holder.items() if isinstance(holder, dict) else enumerate(holder)):
            if _is_account(value, account):
                holder[key], changed = None, True
            elif isinstance(value, (dict, list)):
                open_values.append(value)
    return json.dumps(whole["payload"]) if changed else text


def erase_account(raw: DataFrame, account: str) -> DataFrame:
    """Raw rows without one person's account data; rows that never held it keep their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([without_account(t.as_py(), account) for t in batch.column("data")], pa.string())
            yield batch.set_column(batch.schema.get_field_index("data"), "data", texts)

    return raw.select(*schemas.RAW_COLUMNS).mapInArrow(run, schemas.RAW)
