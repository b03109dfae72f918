"""Parsers for landed response text: durations, counters and timestamps.

All return NULL where the text cannot be read, never a silent zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendline.functions.text import WHITESPACE_CLASS

DURATION_UNITS = (("H", 3600), ("M", 60), ("S", 1))
DATE_UNITS = (("W", 7 * 86400), ("D", 86400))

_ISO_LOCAL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_INTEGER = "^" + WHITESPACE_CLASS + r"*[+-]?[0-9]+" + WHITESPACE_CLASS + "*$"


def duration_seconds(duration: Column, include_days: bool = False) -> Column:
    """Seconds of an ISO-8601 duration, read the way the source reads it.

    The first two characters are dropped; for each of H, M and S present in
    the rest, the first digit run directly before that letter is weighted by
    3600, 60 or 1. Absent letters add 0, a letter with no digits gives NULL,
    and day parts are ignored ('P1DT2H' is 7200, 'PT7.5S' is 5).

    With ``include_days`` the week and day counts of the date part (before
    'T') are added as well ('P1DT2H' is 93600, 'P1W' is 604800).
    """
    rest = F.substring(duration, 3, 1 << 30)
    total = None
    for letter, weight in DURATION_UNITS:
        amount = F.regexp_extract(rest, "([0-9]+)" + letter, 1).try_cast("long")
        part = F.when(~rest.contains(letter), F.lit(0).cast("long")) \
            .otherwise(amount * F.lit(weight))
        total = part if total is None else total + part
    if include_days:
        date_part = F.substring_index(duration, "T", 1)
        for letter, weight in DATE_UNITS:
            amount = F.regexp_extract(date_part, "([0-9]+)" + letter, 1).try_cast("long")
            total = total + F.when(~date_part.contains(letter), F.lit(0).cast("long")) \
                .otherwise(amount * F.lit(weight))
    return F.when(duration.isNull(), F.lit(None).cast("long")).otherwise(total)


def parse_counter(text: Column) -> Column:
    """Signed ASCII integer text, optionally padded with white space, as a long."""
    stripped = F.regexp_replace(text, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
    return F.when(text.rlike(_INTEGER), stripped.try_cast("long"))


def counter_is_bad(text: Column) -> Column:
    """True when a counter is present but is not integer text."""
    return text.isNotNull() & parse_counter(text).isNull()


def _iso_to_utc(text_with_offset: Column) -> Column:
    # The text carries its own offset, so the result does not depend on the
    # session time zone.
    return F.try_to_timestamp(text_with_offset)


def parse_video_published(text: Column) -> Column:
    """Drop the trailing character, then read 'yyyy-MM-ddTHH:mm:ss[.f]' as UTC."""
    body = F.substring(text, F.lit(1), F.char_length(text) - 1)
    ok = body.rlike("^" + _ISO_LOCAL + "$")
    return F.when(ok, _iso_to_utc(F.concat(body, F.lit("Z"))))


def parse_channel_published(text: Column) -> Column:
    """ISO-8601 with optional fraction and 'Z' or ±hh:mm offset (none = UTC)."""
    ok = text.rlike("^" + _ISO_LOCAL + _OFFSET + "?$")
    has_offset = text.rlike(_OFFSET + "$")
    full = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(ok, _iso_to_utc(full))
