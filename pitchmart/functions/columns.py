"""Scalar column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants: seconds and their fraction may be left out, and the text
# ends in Z or in a numeric offset such as +09:00 or +0900.
ISO_INSTANT_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XX",
)

# Text layout of the lookback cutoff that is compared with updatedAt.
CUTOFF_PATTERN = "%Y-%m-%dT%H:%M:%S.{ms}Z"

# Landing folders are named by their UTC hour.
HOUR_LABEL_PATTERN = "yyyyMMdd_HH"

# Game days typed as year-month-day, with one- or two-digit month and day.
GAME_DATE_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Integer value truncated toward zero; NULL when absent or outside INT."""
    return _col(c).try_cast("double").try_cast("int")


def fielding_team(half: str | Column, first: str | Column, second: str | Column) -> Column:
    """Team in the field: the second team in the top half, the first in the bottom."""
    h = _col(half)
    return F.when(h == "top", _col(second)).when(h == "bottom", _col(first)).otherwise(F.lit(""))


def batting_team(half: str | Column, first: str | Column, second: str | Column) -> Column:
    """Team at bat: the first team in the top half, the second in the bottom."""
    h = _col(half)
    return F.when(h == "top", _col(first)).when(h == "bottom", _col(second)).otherwise(F.lit(""))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the non-NULL parts joined by '||'.

    NULL parts are skipped, so ``(a, NULL, b)`` and ``(a, b, NULL)`` share a key.
    """
    return F.md5(F.concat_ws("||", *[_col(c).cast("string") for c in cols]))


def uuid_bytes(c: str | Column) -> Column:
    """The 16 bytes of UUID text; anything but a UUID gives NULL or bytes that do not read back as the text."""
    return F.unhex(F.replace(_col(c), F.lit("-"), F.lit("")))


def uuid_text(c: str | Column) -> Column:
    """Lower-case UUID text of 16 bytes."""
    digits = F.lower(F.hex(_col(c)))
    return F.concat_ws("-", *[F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def mask_email_value(c: str | Column) -> Column:
    """Unsalted SHA-256 hex of a non-empty e-mail; '' for '' and NULL."""
    e = _col(c)
    return F.when(e != "", F.sha2(e, 256)).otherwise(F.lit(""))


def iso_instant(c: str | Column) -> Column:
    """Parse ISO-8601 text with a zone into a timestamp; NULL when unreadable."""
    e = _col(c)
    return F.coalesce(*[F.try_to_timestamp(e, F.lit(p)) for p in ISO_INSTANT_PATTERNS])


def game_date(c: str | Column) -> Column:
    """Calendar date of a typed game day (yyyy-M-d); NULL for any other text."""
    e = _col(c)
    return F.when(e.rlike(GAME_DATE_REGEX), F.try_to_date(e, "yyyy-M-d"))


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd, such as 20240708."""
    e = _col(d)
    return (F.year(e) * 10000 + F.month(e) * 100 + F.dayofmonth(e)).cast("int")


def hour_start(label: str | Column) -> Column:
    """Start of a landing hour ``yyyyMMdd_HH`` as a UTC timestamp."""
    return F.try_to_timestamp(F.concat(_col(label), F.lit("Z")), F.lit(HOUR_LABEL_PATTERN + "X"))


def hour_label(ts: str | Column) -> Column:
    """UTC hour of a timestamp as ``yyyyMMdd_HH``."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), HOUR_LABEL_PATTERN)


def utc_day_label(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp as ``yyyyMMdd``."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyyMMdd")


def ratio(a: str | Column, b: str | Column) -> Column:
    """Fractional division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC, so literals do not depend on the session zone."""
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=timezone.utc)


def parse_hour_label(label: str) -> datetime:
    """Python twin of :func:`hour_start` for run parameters."""
    return datetime.strptime(label, "%Y%m%d_%H").replace(tzinfo=timezone.utc)


def format_hour_label(ts: datetime) -> str:
    return utc(ts).astimezone(timezone.utc).strftime("%Y%m%d_%H")


def iso_cutoff(as_of: datetime, lookback: timedelta = timedelta(hours=1)) -> str:
    """The lookback cutoff as ISO text cut to milliseconds and ending in Z."""
    t = utc(as_of).astimezone(timezone.utc) - lookback
    return t.strftime(CUTOFF_PATTERN).format(ms=f"{t.microsecond // 1000:03d}")


def timestamp_lit(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(utc(ts)).cast("timestamp")
