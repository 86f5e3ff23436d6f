"""Run parameters shared by the models.

Time parameters are kept as ISO-8601 text and turned into Spark literals
inside the plans, so no driver-local time zone ever touches them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Params:
    """Parameters of one build.

    since: initial load watermark, used when a raw table holds no timestamp yet.
    start_date: first reporting period of the KPIs.
    as_of: the wall clock of the run; periods starting at or after its month
        (or quarter) are incomplete and left out.
    active_months: a contributor is active when their last contribution falls
        within this many calendar months before as_of.
    threshold: share of merged pull requests the bus factor must cover.
    """

    since: str = "2019-01-01"
    start_date: str = "2023-01-01T00:00:00Z"
    as_of: str = "2026-07-15T00:00:00Z"
    active_months: int = 3
    threshold: float = 0.8

    def with_(self, **kw) -> "Params":
        return replace(self, **kw)

    @staticmethod
    def now(**kw) -> "Params":
        """Parameters with as_of captured once from the current UTC clock."""
        clock = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        return Params(as_of=clock.strftime("%Y-%m-%dT%H:%M:%SZ"), **kw)


DEFAULT = Params()
