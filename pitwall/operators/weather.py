"""Session weather summaries.

A summary is 27 aggregate expressions.  ``weather_aggs`` takes an optional
session filter so that the race and qualifying summaries of an event come out of
one ``groupBy(event)`` with conditional aggregates, instead of two summaries
joined back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import duration_to_seconds, flag_to_bool
from pitwall.operators.laps import deal_by_event
from pitwall.sources.schemas import EVENT_KEY, SESSION_KEY, WEATHER_KEY

# Weather measures and their feature names.
WEATHER_MEASURES = (
    ("AirTemp", "air_temp"),
    ("TrackTemp", "track_temp"),
    ("Humidity", "humidity"),
    ("Pressure", "pressure"),
    ("WindSpeed", "wind_speed"),
)

COVERAGE_COLUMNS = ("wx_samples", "wx_span_s", "rain_rate", "rain_any")
NUMERIC_COLUMNS = tuple(
    f"{name}_{stat}" for _, name in WEATHER_MEASURES for stat in ("mean", "std", "min", "max")
)
WIND_COLUMNS = ("wind_dir_x_mean", "wind_dir_y_mean", "wind_dir_deg_mean")
SUMMARY_COLUMNS = COVERAGE_COLUMNS + NUMERIC_COLUMNS + WIND_COLUMNS


def distinct_samples(weather: DataFrame) -> DataFrame:
    """One row per sample; repeats are exact copies.

    Samples are dealt out by event, which serves this step and the summaries.
    """
    measures = [c for c, _ in WEATHER_MEASURES] + ["WindDirection", "Rainfall"]
    return deal_by_event(weather.select(*WEATHER_KEY, *measures), weather.count()).distinct()


def _only(c: Column, cond: Column | None) -> Column:
    return c if cond is None else F.when(cond, c)


def coverage_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Sample count, time span, share of rainy samples and whether it rained."""
    secs = _only(duration_to_seconds("Time"), cond)
    rain = _only(flag_to_bool("Rainfall"), cond)
    n = F.count(_only(F.lit(1), cond))
    return {
        "wx_samples": n if cond is None else F.when(n > 0, n),
        "wx_span_s": F.max(secs) - F.min(secs),
        "rain_rate": F.avg(rain.cast("double")),
        "rain_any": F.bool_or(rain),
    }


def numeric_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Mean, sample std (0 below two values), min and max of each measure."""
    out: dict[str, Column] = {}
    for col, name in WEATHER_MEASURES:
        x = _only(F.col(col), cond)
        out[f"{name}_mean"] = F.avg(x)
        out[f"{name}_std"] = F.coalesce(F.stddev_samp(x), F.lit(0.0))
        out[f"{name}_min"] = F.min(x)
        out[f"{name}_max"] = F.max(x)
    if cond is not None:
        # The std of a session without samples is NULL like every other column.
        present = F.count(_only(F.lit(1), cond)) > 0
        for _, name in WEATHER_MEASURES:
            out[f"{name}_std"] = F.when(present, out[f"{name}_std"])
    return out


def wind_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Circular mean of wind direction as a unit vector and its angle in [0, 360)."""
    rad = F.radians(_only(F.col("WindDirection"), cond))
    x, y = F.avg(F.cos(rad)), F.avg(F.sin(rad))
    return {
        "wind_dir_x_mean": x,
        "wind_dir_y_mean": y,
        "wind_dir_deg_mean": F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0)),
    }


def weather_aggs(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """The 27 summary aggregates, optionally restricted to rows meeting ``cond``."""
    aggs: dict[str, Column] = {}
    aggs.update(coverage_aggs(cond))
    aggs.update(numeric_aggs(cond))
    aggs.update(wind_aggs(cond))
    return [aggs[n].alias(prefix + n) for n in SUMMARY_COLUMNS]


def session_weather(weather: DataFrame, aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per session with samples: the chosen aggregates (default: the full summary)."""
    samples = distinct_samples(weather)
    if aggs is None:
        return samples.groupBy(*SESSION_KEY).agg(*weather_aggs())
    return samples.groupBy(*SESSION_KEY).agg(*[e.alias(n) for n, e in aggs.items()])


def weather_summary(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """The summary of every listed session, all NULL for sessions without samples."""
    return sessions.select(*SESSION_KEY).distinct().join(session_weather(weather), list(SESSION_KEY), "left")


def event_weather(weather: DataFrame, events: DataFrame) -> DataFrame:
    """Race (``wx_r_``) and qualifying (``wx_q_``) summaries side by side per event.

    One aggregate keyed by event computes both with conditional expressions.
    """
    samples = distinct_samples(weather).where(F.col("session").isin("R", "Q"))
    race, quali = F.col("session") == "R", F.col("session") == "Q"
    wide = samples.groupBy(*EVENT_KEY).agg(
        *weather_aggs(race, "wx_r_"), *weather_aggs(quali, "wx_q_")
    )
    return events.select(*EVENT_KEY).distinct().join(wide, list(EVENT_KEY), "left")
