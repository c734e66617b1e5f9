"""Parsers for the text encodings found in timing exports.

Each function takes and returns a ``Column``.  Values that do not match the
accepted grammar become SQL NULL rather than raising, so one bad cell never
fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration as written by the exporter: "[-]D days [+]HH:MM:SS[.f]".
DURATION_PATTERN = r"^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"

# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

# A plain unsigned decimal, as used in clock text.
DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)"

# Texts (stripped and lower-cased) that mean "true" in a flag column.
TRUE_FLAG_WORDS = ("true", "1", "t", "yes", "y")

# Texts (white space removed, lower-cased) that mean "no time" on a qualifying sheet.
EMPTY_CLOCK_WORDS = ("", "-", "nan", "none")

# What regular expressions count as white space.
WHITE_SPACE = " \t\n\x0b\f\r"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def duration_to_seconds(c: Column | str) -> Column:
    """Duration text to seconds: ``D * 86400 + HH * 3600 + MM * 60 + SS.f``.

    ``0 days 00:01:18.792000`` is 78.792 and ``-1 days +23:59:59.100000`` is -0.9.
    Anything else, including ``NaT``, ``nan`` and clock text, is NULL.  The pattern
    is matched once; the parts of a text that fits are cut out at its separators.
    """
    s = strip_edges(c)
    clock = F.substring_index(F.substring_index(s, " ", -1), "+", -1)
    days = F.substring_index(s, " ", 1).try_cast("double")
    hours = F.substring_index(clock, ":", 1).try_cast("double")
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("double")
    seconds = F.substring_index(clock, ":", -1).try_cast("double")
    value = days * F.lit(86400.0) + hours * F.lit(3600.0) + minutes * F.lit(60.0) + seconds
    return F.when(s.rlike(DURATION_PATTERN), value)


def seconds_to_duration(c: Column | str) -> Column:
    """Seconds to duration text ``D days HH:MM:SS.ffffff``, rounded to the microsecond.

    A negative value renders with a negative day count and a positive clock,
    ``-1 days +23:59:59.100000`` for -0.9, which reads back to the same seconds.
    """
    micros = F.round(_col(c) * F.lit(1_000_000.0)).cast("long")
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
    rest = micros - days * F.lit(MICROS_PER_DAY)
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        F.floor(rest / F.lit(3_600_000_000)).cast("long"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long"),
        F.floor((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("long"),
        (rest % F.lit(1_000_000)).cast("long"),
    )
    sep = F.when(days < 0, F.lit(" days +")).otherwise(F.lit(" days "))
    return F.when(micros.isNotNull(), F.concat(days.cast("string"), sep, clock))


def flag_to_bool(c: Column | str) -> Column:
    """Boolean-like text to a non-null boolean: only true, 1, t, yes, y are true."""
    s = F.lower(strip_edges(c))
    return F.coalesce(s.isin(*TRUE_FLAG_WORDS), F.lit(False))


def text_to_number(c: Column | str) -> Column:
    """Numeric text to double (sign, digits, fraction, exponent); junk is NULL."""
    s = strip_edges(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def car_number(c: Column | str) -> Column:
    """Car number text to int: ``7`` and ``7.0`` are 7; fractions and junk are NULL."""
    x = text_to_number(c)
    return F.when((x == F.floor(x)) & (F.abs(x) < F.lit(2.0**31)), x.cast("int"))


def clock_to_seconds(c: Column | str) -> Column:
    """Qualifying clock text to seconds.

    All white space is removed first.  Blank, ``-``, ``nan`` and ``none`` are NULL.
    ``m:ss.fff`` (split at the first colon: integer minutes, decimal seconds) is
    ``60 * m + s``; a plain decimal passes through.  Anything else is NULL.
    """
    s = F.regexp_replace(_col(c).cast("string"), r"\s", "")
    with_colon = rf"^(\d+):({DECIMAL_PATTERN})$"
    plain = rf"^({DECIMAL_PATTERN})$"
    minutes = F.regexp_extract(s, with_colon, 1).try_cast("double")
    secs = F.regexp_extract(s, with_colon, 2).try_cast("double")
    return (
        F.when(F.lower(s).isin(*EMPTY_CLOCK_WORDS), F.lit(None).cast("double"))
        .when(s.rlike(with_colon), minutes * F.lit(60.0) + secs)
        .when(s.rlike(plain), F.regexp_extract(s, plain, 1).try_cast("double"))
    )
