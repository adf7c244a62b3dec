"""Context that identifies a single job run."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Run:
    """`clock` is the run's local time, used to timestamp the marts and to measure freshness.

    `load_id` identifies the data the run appends. Retries reuse the same id, which makes appends idempotent.
    """

    clock: dt.datetime = field(default_factory=dt.datetime.now)
    load_id: str = field(
        default_factory=lambda: f"run-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
