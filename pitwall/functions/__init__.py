"""Column expressions for the raw exports' text encodings.

All of them are built from native Spark SQL functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from pitwall.functions.parsing import (
    DURATION_PATTERN,
    TRUE_FLAG_WORDS,
    car_number,
    clock_to_seconds,
    duration_to_seconds,
    flag_to_bool,
    seconds_to_duration,
    strip_edges,
    text_to_number,
)

__all__ = [
    "DURATION_PATTERN",
    "TRUE_FLAG_WORDS",
    "car_number",
    "clock_to_seconds",
    "duration_to_seconds",
    "flag_to_bool",
    "seconds_to_duration",
    "strip_edges",
    "text_to_number",
]
