"""Time parsing and formatting for periods, series labels and report stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions.numbers import trim_ws

# Period formats accepted, tried in this order: a bare year, ISO date, day-first date, ISO date and time.
PERIOD_FORMATS = ["yyyy", "yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]
# The same formats as patterns whose groups give year, month, day, hour, minute and second.
PERIOD_PATTERNS = [
    (r"^(\d{4})$", (1, None, None, None, None, None)),
    (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, None, None, None)),
    (r"^(\d{2})/(\d{2})/(\d{4})$", (3, 2, 1, None, None, None)),
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
]

EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_lenient(c: Column | str) -> Column:
    """Trimmed text read by the first matching period format; null when none fits.

    Fields are taken from the text and assembled without a time zone, so the
    session's zone and its daylight-saving gaps never shift a value; impossible
    dates such as 30 February give null.
    """
    t = trim_ws(_col(c))
    parsed = []
    for pattern, groups in PERIOD_PATTERNS:
        parts = [
            F.regexp_extract(t, pattern, g).cast("int") if g else F.lit(1 if i < 3 else 0)
            for i, g in enumerate(groups)
        ]
        parsed.append(F.when(t.rlike(pattern), F.try_make_timestamp_ntz(*parts)))
    return F.coalesce(*parsed)


def parse_time(c: Column | str, name: str) -> Column:
    """Period text to timestamp; any non-null value that fits no format fails the job."""
    c = _col(c)
    parsed = parse_time_lenient(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(
            F.concat(F.lit(f"column {name} holds a value that is not a date: "), c)
        ).cast("timestamp_ntz")
    )


def date_and_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp without time zone, whatever the session's zone."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def format_time(ts: Column | str, freq: Column | str) -> Column:
    """Write a timestamp in its series' style: year for yearly, date and time below a day."""
    text, freq = date_and_time(ts), _col(freq)
    return (
        F.when(freq == "YE", F.substring(text, 1, 4)).when(freq.isin("T", "H"), text).otherwise(F.substring(text, 1, 10))
    )


def days_since_epoch(ts: Column | str) -> Column:
    """Fractional days since 1970-01-01 of a timestamp without time zone."""
    epoch = F.expr(EPOCH_NTZ)
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts).cast("timestamp_ntz")) / F.lit(86400000000.0)


def report_timestamp(instant: Column | str, zone: Column | str, valid_zone: Column) -> Column:
    """UTC instant shown in the requester's zone, e.g. ``25/06/2024, 10:30:00 AM (America/Bogota)``.

    ``valid_zone`` tells whether ``zone`` is a known region name; other zones give null.
    """
    instant, zone = _col(instant), _col(zone)
    local = F.convert_timezone(F.lit("UTC"), zone, instant.cast("timestamp_ntz"))
    text, hour = date_and_time(local), F.hour(local)
    return F.when(
        valid_zone,
        F.format_string(
            "%s/%s/%s, %02d%s %s (%s)",
            F.substring(text, 9, 2), F.substring(text, 6, 2), F.substring(text, 1, 4),
            (hour + 11) % 12 + 1, F.substring(text, 14, 6), F.when(hour < 12, "AM").otherwise("PM"), zone,
        ),
    )
