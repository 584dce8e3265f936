"""Load-time parsing and UTC text formats, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A load time: yyyy-MM-dd, optionally a space or 'T' and HH:mm with optional
# :ss and fraction, then optionally 'Z' or an offset +HH:mm / -HH:mm.
LOAD_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(?:[.][0-9]+)?)?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))?$"
)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def load_instant_seconds(col: Column | str) -> Column:
    """Epoch seconds of a load-time string, or null when it is not a time.

    Without a zone the value is UTC; a date alone is midnight UTC.  The
    calendar date, hour, minute and second are validated.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = _trimmed(c)
    def group(i: int) -> Column:
        return F.regexp_extract(t, LOAD_TIME_PATTERN, i)

    hm = F.when(group(2) == "", F.lit("00:00")).otherwise(group(2))
    ss = F.when(group(3) == "", F.lit(":00")).otherwise(group(3))
    local = F.concat(group(1), F.lit(" "), hm, ss, F.lit("+00:00"))
    wall = F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    off_h = group(6).try_cast("int")
    off_m = group(7).try_cast("int")
    offset = F.when(group(5) == "", F.lit(0)).otherwise(
        F.when((off_h <= 23) & (off_m <= 59),
               (off_h * 3600 + off_m * 60) * F.when(group(5) == "-", -1).otherwise(1)))
    return F.when(t.rlike(LOAD_TIME_PATTERN), F.unix_seconds(wall) - offset)


def day_bucket(col: Column | str) -> Column:
    """UTC calendar day ('yyyy-MM-dd') of a load-time string; null when not a time.

    The common form 'yyyy-MM-dd HH:mm:ss' (19 characters, a space at 11) is
    parsed directly by a strict timestamp parse; every other form goes
    through the full grammar check.
    """
    c = F.col(col) if isinstance(col, str) else col
    common = (F.length(c) == 19) & (F.substring(c, 11, 1) == " ")
    # A value of that shape may still be another form, such as one with trailing spaces.
    fast = F.unix_seconds(F.try_to_timestamp(F.concat(c, F.lit("+00:00")),
                                             F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    secs = F.coalesce(F.when(common, fast), load_instant_seconds(c))
    days = F.floor(secs / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format a TIMESTAMP as UTC wall-clock text whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # Counted from the epoch, so a clock change in the session's zone moves nothing.
    wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(c.cast("timestamp")))
    return F.date_format(wall, fmt)


def epoch_text(col: Column | str) -> Column:
    """Epoch seconds truncated toward zero, as plain decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    # Beyond the long range every double is whole.
    return F.coalesce(c.try_cast("bigint").cast("string"),
                      c.try_cast("decimal(38,0)").cast("string"))
