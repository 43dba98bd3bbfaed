"""Conversion of a caller's reference time to epoch seconds (no clock reads)."""

from __future__ import annotations

import datetime as dt


def to_epoch_seconds(as_of) -> int:
    """Epoch seconds of ``as_of``: an int/float epoch, a datetime (naive = UTC)
    or an ISO-8601 string such as ``2026-01-01 00:30:00`` (UTC unless zoned)."""
    if isinstance(as_of, bool):
        raise TypeError("as_of must be a time, not a bool")
    if isinstance(as_of, (int, float)):
        return int(as_of)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return int(as_of.timestamp())
    raise TypeError(f"unsupported as_of {as_of!r}")
