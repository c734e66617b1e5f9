"""Group-median filling of missing values.

A missing value takes the median of its group (session and driver), else the
median of its session; both medians are taken before any filling.  Rows are
hash-partitioned by session once, which serves both the group and the session
windows; a session is bounded by its laps, so the exact medians stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import car_number, duration_to_seconds, seconds_to_duration
from pitwall.operators.laps import attach_session_driver
from pitwall.sources.schemas import SESSION_KEY

SK = list(SESSION_KEY)

# Result durations and their seconds columns.
RESULT_DURATIONS = {"Q1": "q1_s", "Q2": "q2_s", "Q3": "q3_s", "Time": "race_time_s"}
RESULT_NUMERICS = ("Position", "GridPosition", "Points", "Laps")

# Lap durations and their seconds columns.
LAP_DURATIONS = {
    "Time": "time_s", "LapTime": "lap_time_s", "Sector1Time": "sector1_s", "Sector2Time": "sector2_s",
    "Sector3Time": "sector3_s", "LapStartTime": "lap_start_s",
}
LAP_NUMERICS = ("LapNumber", "Stint", "TyreLife", "Position", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST")


def fill_group_median(df: DataFrame, cols: list[str], group: list[str], session: list[str] = SK) -> DataFrame:
    """Fill each NULL with its group's median, else its session's (NULL keys form one group)."""
    by_group = Window.partitionBy(*session, *group)
    by_session = Window.partitionBy(*session)
    # All columns at once, so that each of the two windows is walked once.
    return df.repartition(*session).withColumns({
        c: F.coalesce(F.col(c), F.median(c).over(by_group), F.median(c).over(by_session)) for c in cols})


def impute_lap_times(laps: DataFrame) -> DataFrame:
    """Lap seconds filled from the car's session median, else the session median."""
    # Repeated laps are exact copies, so de-duplicating the pruned columns (which
    # include the lap key) drops the same rows with a narrower shuffle.
    distinct = laps.select(*SK, "DriverNumber", "LapNumber", "LapTime").distinct().select(
        *SK, "DriverNumber", "LapNumber",
        duration_to_seconds("LapTime").alias("lap_time_s"),
        car_number("DriverNumber").alias("_car"),
    )
    return fill_group_median(distinct, ["lap_time_s"], ["_car"]).drop("_car")


def impute_results(results: DataFrame) -> DataFrame:
    """Result durations (as seconds) and numbers filled by driver, else session, medians."""
    parsed = results.dropDuplicates().select(
        *SK, "DriverNumber", "Abbreviation",
        *[duration_to_seconds(c).alias(s) for c, s in RESULT_DURATIONS.items()],
        *[F.col(c).cast("double").alias(c) for c in RESULT_NUMERICS],
    )
    return fill_group_median(parsed, list(RESULT_DURATIONS.values()) + list(RESULT_NUMERICS), ["Abbreviation"])


def impute_laps(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Laps with a driver from the same session's results, durations and numbers filled."""
    pruned = laps.select(*SK, "DriverNumber", *LAP_DURATIONS, *[c for c in LAP_NUMERICS if c != "LapNumber"], "LapNumber")
    attached = attach_session_driver(pruned.distinct(), results)
    parsed = attached.select(
        *SK, "DriverNumber", "Abbreviation",
        *[duration_to_seconds(c).alias(s) for c, s in LAP_DURATIONS.items()],
        *[F.col(c).cast("double").alias(c) for c in LAP_NUMERICS],
    )
    return fill_group_median(parsed, list(LAP_DURATIONS.values()) + list(LAP_NUMERICS), ["Abbreviation"])


def as_duration_text(df: DataFrame, durations: dict[str, str]) -> DataFrame:
    """Seconds columns rendered back to duration text under their original names."""
    out = df
    for text_col, secs in durations.items():
        out = out.withColumn(text_col, seconds_to_duration(secs)).drop(secs)
    return out
