"""Run-time arithmetic for the scheduled jobs: which day or hourly slot a run covers.

Every value is derived from one ``as_of`` instant passed in by the caller, never from the
machine clock, so a rerun of the same instant always reads and writes the same slot.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone


def as_utc(as_of: datetime | str) -> datetime:
    """Parse ``as_of`` (a datetime or ``yyyy-MM-dd HH:mm:ss`` text) as a UTC instant."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def relative_slot(as_of: datetime | str, days: int = 0, hours: int = 0) -> tuple[str, str]:
    """Date ``yyyyMMdd`` and hour ``HH`` of the single instant ``as_of`` shifted back.

    Both parts come from the same shifted instant, so a run at 01:30 that looks two hours
    back lands on 23:00 of the previous day.
    """
    t = as_utc(as_of) - timedelta(days=days, hours=hours)
    return t.strftime("%Y%m%d"), t.strftime("%H")


def previous_day(as_of: datetime | str) -> str:
    """Calendar day before ``as_of`` as ``yyyyMMdd``."""
    return relative_slot(as_of, days=1)[0]


def slot_folder(date: str, hour: str | None = None) -> str:
    """Folder name of a day (``yyyyMMdd``) or an hourly slot (``yyyyMMdd-HH``)."""
    return date if hour is None else f"{date}-{hour}"


def run_stamp(as_of: datetime | str, days: int = 0) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text of ``as_of`` shifted back by ``days`` (24-hour clock)."""
    return (as_utc(as_of) - timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
