"""Strict typing of raw export text.

Every parser returns null for a malformed value instead of raising, in both
ANSI and non-ANSI mode, so one bad field never drops or fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the typed table.
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"          # MM/dd/yyyy, zero padded
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"       # HH:mm, 00:00 to 23:59
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"  # plain decimal number
DIGITS_PATTERN = r"^[0-9]+\z"

# English weekday names, Monday first (ISO numbering 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The placeholder point the export uses for unknown places.
PLACEHOLDER_LON = -120.5
PLACEHOLDER_LAT = 90.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """``MM/dd/yyyy`` text that names a real calendar day, as a date; else null."""
    text = _col(text)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))


def strict_hour(text: Column | str) -> Column:
    """Hour 0-23 of ``HH:mm`` text; null for anything else (``7:05``, ``24:00``)."""
    text = _col(text)
    return F.when(text.rlike(TIME_PATTERN), F.substring(text, 1, 2).cast("int"))


def strict_minute_of_day(text: Column | str) -> Column:
    """Minutes since midnight of ``HH:mm`` text; null for anything else."""
    text = _col(text)
    return F.when(
        text.rlike(TIME_PATTERN),
        F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int"),
    )


def decimal_number(text: Column | str) -> Column:
    """A plain decimal number written as text, as a double; else null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def exact_decimal(text: Column | str) -> Column:
    """The same numbers as :func:`decimal_number`, kept exact as decimal(30, 12)."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(30,12)"))


def row_id(text: Column | str) -> Column:
    """The digits of a ``PdId`` as a long; null when it is not all digits."""
    text = _col(text)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def offense_code(pd_id_text: Column | str) -> Column:
    """The offense code: the last five digits of ``PdId``, as an int."""
    return (row_id(pd_id_text) % 100000).cast("int")


# White space removed from both ends of labels: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def clean_label(text: Column | str) -> Column:
    """Category or district text folded to one spelling: outer white space removed, upper case."""
    return F.upper(F.btrim(_col(text), F.lit(WHITE_SPACE)))


def clean_label_sql(column_sql: str) -> str:
    """DuckDB spelling of :func:`clean_label`, for reference SQL."""
    return f"upper(trim({column_sql}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"


def weekday_number(date: Column | str) -> Column:
    """ISO weekday of a date: 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(date)) + 5) % 7 + 1).cast("int")


def weekday_name(date: Column | str) -> Column:
    """English weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_number(date))


def is_placeholder_point(lon: Column, lat: Column) -> Column:
    """True for the export's placeholder point for unknown places."""
    return (lon == F.lit(PLACEHOLDER_LON)) & (lat == F.lit(PLACEHOLDER_LAT))


def epoch_minutes(date_text: Column | str, time_text: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of a strict date plus a strict ``HH:mm`` time; else null."""
    return F.unix_date(strict_date(date_text)).cast("bigint") * 1440 + strict_minute_of_day(time_text)


def minutes_to_timestamp(minutes: Column | str) -> Column:
    """Timestamp without time zone for a count of minutes since 1970-01-01 00:00."""
    return F.expr(f"timestampadd(MINUTE, {_sql(minutes)}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def incident_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Timestamp (no time zone) of a strict date plus a strict ``HH:mm`` time; else null."""
    date = strict_date(date_text)
    minutes = strict_minute_of_day(time_text)
    return F.when(date.isNotNull() & minutes.isNotNull(),
                  F.to_timestamp_ntz(date) + F.make_dt_interval(mins=minutes))


def starts_with_arrest(resolution: Column | str) -> Column:
    """True when a resolution, cleaned, starts with ARREST; false when null."""
    return F.coalesce(clean_label(resolution).startswith("ARREST"), F.lit(False))
