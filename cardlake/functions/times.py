"""Event-time parsing and UTC calendar fields, as built-in column expressions.

Every result here is independent of the session time zone: parsing always
carries an explicit offset, and days and hours come from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions._cols import as_col

# Accepted layout of event-time text: date, 'T' or one space, time with an
# optional 1-6 digit fraction, then optionally 'Z' or a +HH:mm / -HH:mm offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text) -> Column:
    """Instant denoted by ISO-8601 event-time text, or NULL when it is not valid.

    Text without a zone is read as UTC. Impossible dates and times (02-30, hour
    24) and any other layout give NULL; nothing raises.
    """
    text = as_col(text)
    normalised = F.concat(
        F.regexp_replace(text, " ", "T"),
        F.when(text.rlike(_ZONE_SUFFIX), F.lit("")).otherwise(F.lit("+00:00")),
    )
    parsed = F.try_to_timestamp(normalised, F.lit(_PARSE_FORMAT))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23, of an instant."""
    micros = F.unix_micros(as_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def format_event_time(ts) -> Column:
    """ISO-8601 UTC text with six fraction digits and a +00:00 offset.

    Built from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(as_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))

    def part(unit: int, modulo: int, width: int) -> Column:
        value = F.pmod(F.floor(of_day / F.lit(unit)), F.lit(modulo)).cast("long")
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        part(MICROS_PER_HOUR, 24, 2),
        F.lit(":"),
        part(60_000_000, 60, 2),
        F.lit(":"),
        part(1_000_000, 60, 2),
        F.lit("."),
        F.lpad(F.pmod(of_day, F.lit(1_000_000)).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
