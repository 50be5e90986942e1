"""Column expressions for review times.

Review dates are epoch seconds written as text. Calendar fields are derived
from the instant itself (microseconds since the epoch), so the UTC year and
month never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microsecond bounds of years 1 through 9999 (0001-01-01 to 9999-12-31T23:59:59.999999 UTC).
MIN_MICROS = -62135596800 * 1_000_000
MAX_MICROS = 253402300800 * 1_000_000 - 1
MICROS_PER_DAY = 86_400_000_000


def parse_epoch_seconds(raw: Column) -> Column:
    """Epoch seconds as text to a timestamp.

    Surrounding ASCII white space is ignored; a fraction or an exponent is
    allowed; the value is truncated to microseconds. NULL when the text is
    null, empty, not a number, or outside years 1 to 9999.
    """
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    seconds = trimmed.try_cast("decimal(38,20)")
    micros = (seconds * F.lit(1_000_000).cast("decimal(7,0)")).try_cast("long")
    in_range = micros.between(MIN_MICROS, MAX_MICROS)
    return F.when(in_range, F.timestamp_micros(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of a timestamp, as an int."""
    return F.year(utc_date(ts)).cast("int")


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
