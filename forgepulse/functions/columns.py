"""Scalar column builders.

Every helper returns a ``Column`` made of Spark built-ins, so the whole
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO-8601 text such as ``2026-07-15T00:00:00Z``.

    Built from text rather than a Python datetime so the driver's local zone
    plays no part.
    """
    return F.to_timestamp(F.lit(text))


def iso_utc(col: Column | str) -> Column:
    """Parse ISO-8601 text (``...Z`` or with an offset) to a UTC timestamp.

    Text that is not a timestamp gives null rather than failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c)


def json_leaf(payload: Column, path: str) -> Column:
    """The scalar at a dotted path of a parsed payload struct, as text."""
    out = payload
    for part in path.split("."):
        out = out.getField(part)
    return out


def repository(url: Column) -> Column:
    """``owner/name`` from an API url: the two path segments after ``/repos/``, else null."""
    return F.nullif(F.regexp_extract(url, r"/repos/([^/?#]+/[^/?#]+)", 1), F.lit(""))


def bot_flag(account_type: Column, login: Column) -> Column:
    """Three-valued bot test: type is exactly 'Bot' or the login contains 'bot'.

    False only when both tests are false; null when one is unknown and the
    other false. A person whose name contains 'bot' is flagged too.
    """
    return (account_type == F.lit("Bot")) | F.lower(login).contains("bot")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours elapsed from start to end, truncated toward zero.

    10:59 to 11:01 is 0; an end 90 minutes before the start is -1; null if
    either side is null.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("HOUR", s, e)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from start to end, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e)


def period_start(unit: str, ts: Column | str) -> Column:
    """First instant of the UTC day, week, month, quarter or year of ts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(unit, c)


_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_label(name: Column) -> Column:
    """Fold label spelling variants: trim white space, lower-case (Unicode).

    'Bug ', 'bug' and 'BUG' all become 'bug'. An empty result becomes null.
    """
    folded = F.lower(F.regexp_replace(name, _EDGE_SPACE, ""))
    return F.when(folded != "", folded)
