"""Calendar keys derived from dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(d: Column | str) -> Column:
    """Sortable month key such as ``2023-09``."""
    return F.date_format(d, "yyyy-MM")


def month_label(d: Column | str) -> Column:
    """English month label such as ``Sep 2023``."""
    return F.date_format(d, "MMM yyyy")


def month_start(month: Column | str) -> Column:
    """First day of the month named by a ``yyyy-MM`` key."""
    month = F.col(month) if isinstance(month, str) else month
    return F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
