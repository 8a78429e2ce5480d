"""Hour buckets: whole hours since the epoch and their chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_hour(ts) -> Column:
    """floor(epoch milliseconds / 3,600,000) of a timestamp, independent of the session zone."""
    ms = F.unix_millis(_col(ts))
    return ((ms - F.pmod(ms, F.lit(MILLIS_PER_HOUR))) / F.lit(MILLIS_PER_HOUR)).cast("long")


def hour_label(hour, time_zone: str = "UTC") -> Column:
    """``yyyy-MM-dd - H:00 to H2:00`` for an epoch hour shown in ``time_zone``.

    Hours carry no leading zero and H2 = (H + 1) mod 24.  The wall clock is
    computed on a zone-less timestamp, so the session time zone plays no part.
    """
    h = _col(hour).cast("long")
    days = F.floor(h / 24).cast("int")
    utc_wall = F.make_timestamp_ntz(
        F.year(F.date_from_unix_date(days)), F.month(F.date_from_unix_date(days)),
        F.dayofmonth(F.date_from_unix_date(days)), F.pmod(h, F.lit(24)).cast("int"),
        F.lit(0), F.lit(0))
    local = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall)
    start = F.hour(local)
    return F.format_string(
        "%s - %d:00 to %d:00", F.date_format(local, "yyyy-MM-dd"), start, F.pmod(start + 1, F.lit(24)))
