"""Date and time expressions. All use UTC regardless of the session time zone, and none raises on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    rint,
    split,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from threadmill.functions.expressions import bind

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
# Epoch seconds at the start of the years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800

# Spark's built-in cast is both too lenient (it accepts a bare year) and too strict (it rejects the compact formats).
_HOUR, _SIXTY = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
_ISO_8601 = (
    r"\A(?!0000)(?:\d{4}-\d\d-\d\d|\d{8})"
    rf"(?:[T ]{_HOUR}(?:{_SIXTY}{_SIXTY}|:{_SIXTY}(?::{_SIXTY}(?:\.\d+)?)?)(?:Z|[+-]{_HOUR}:{_SIXTY})?)?\z"
)
_ISO_COMPONENTS = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ]?(\d\d)?:?(\d\d)?:?(\d\d)?\.?(\d{0,6})\d*Z?([+-]?)(\d\d)?:?(\d\d)?\z"
# Produces date, hour, minute, second, offset hours and offset minutes. Leading zeros default missing components to 0.
_ISO_REPLACEMENT = r"$1-$2-$3,0$4,0$5,0$6.$7,$8\0$9,$8\0$10"


def parse_time(epoch_seconds: Column, iso_text: Column) -> Column:
    """Parse a timestamp from epoch seconds or, if null, from ISO 8601 text. Return null outside the years 1 to 9999."""
    micros = when(epoch_seconds.isNotNull(), _epoch_micros(epoch_seconds)).otherwise(
        _iso_micros(iso_text)
    )
    min_micros = _FIRST_SECOND * _MICROS_PER_SECOND
    max_micros = _END_SECOND * _MICROS_PER_SECOND - 1
    return bind(
        micros,
        lambda value: when(
            value.between(min_micros, max_micros), timestamp_micros(value)
        ),
    )


def utc_day(timestamp: Column) -> Column:
    micros = unix_micros(timestamp)
    micros_per_day = lit(_SECONDS_PER_DAY * _MICROS_PER_SECOND)
    midnight = micros - pmod(micros, micros_per_day)
    return date_from_unix_date(
        call_function("div", midnight, micros_per_day).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def _epoch_micros(seconds: Column) -> Column:
    # Scale the fractional part separately, since a double of this magnitude would lose microsecond precision.
    int_seconds = floor(seconds)
    micros = int_seconds * _MICROS_PER_SECOND + rint(
        (seconds - int_seconds) * _MICROS_PER_SECOND
    ).cast("bigint")
    return when(seconds.between(_FIRST_SECOND, _END_SECOND), micros)


def _iso_micros(text: Column) -> Column:
    def to_micros(components: Column) -> Column:
        hours = components[1].cast("bigint") - components[4].cast("bigint")
        minutes = components[2].cast("bigint") - components[5].cast("bigint")
        days = unix_date(components[0].try_cast("date")).cast("bigint")
        micros_of_minute = (
            components[3].cast("decimal(8,6)") * _MICROS_PER_SECOND
        ).cast("bigint")
        return ((days * 24 + hours) * 60 + minutes) * (
            60 * _MICROS_PER_SECOND
        ) + micros_of_minute

    return when(
        text.rlike(_ISO_8601),
        bind(
            split(regexp_replace(text, _ISO_COMPONENTS, _ISO_REPLACEMENT), ","),
            to_micros,
        ),
    )
