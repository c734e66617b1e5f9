"""Session results: standard result columns, gaps, ordering, labels and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import car_number, duration_to_seconds, text_to_number
from pitwall.sources.schemas import EVENT_KEY, SESSION_KEY

EK = list(EVENT_KEY)

# The ten standard result columns, in order.
RESULT_COLUMNS = (
    "Abbreviation", "driver_number", "team", "grid_pos", "finish_pos", "pos_gain",
    "status", "points", "laps_completed", "race_gap_s",
)

# Columns that reveal the race outcome and must not be model inputs.
LEAKAGE_COLUMNS = ("finish_pos", "pos_gain", "points", "laps_completed", "race_gap_s")


def pre_race_guard(columns: list[str]) -> tuple[str, ...]:
    """A stricter guard for models scored before the race: the outcome columns plus
    everything only known after it (status, race-lap features, race weather)."""
    from pitwall.operators.lap_features import RACE_FEATURES

    after = set(LEAKAGE_COLUMNS) | {"status"} | set(RACE_FEATURES)
    return tuple(c for c in columns if c in after or c.startswith("wx_r_"))


def race_rows(results: DataFrame) -> DataFrame:
    """Race results, exact repeated rows counted once."""
    return results.where(F.col("session") == "R").dropDuplicates()


def coerce_numeric(results: DataFrame) -> DataFrame:
    """Car number and classified position as numbers next to their text."""
    return results.select(
        *SESSION_KEY, "DriverNumber", "ClassifiedPosition",
        car_number("DriverNumber").alias("driver_number"),
        text_to_number("ClassifiedPosition").alias("classified_num"),
    )


def gap_to_leader(race: DataFrame) -> DataFrame:
    """Race time in seconds and its gap to the event's fastest race time."""
    t = duration_to_seconds("Time")
    return race.withColumn("race_time_s", t).withColumn(
        "race_gap_s", F.col("race_time_s") - F.min("race_time_s").over(Window.partitionBy(*EK))
    )


def standardize_results(race: DataFrame) -> DataFrame:
    """The ten standard result columns per race row.

    ``finish_pos`` is the classified position read as a number, so retirements
    and disqualifications (``R``, ``D``) have none; ``Position`` is never used.
    """
    timed = gap_to_leader(race)
    grid = F.col("GridPosition").cast("double")
    finish = text_to_number("ClassifiedPosition")
    return timed.select(
        *EK,
        "Abbreviation",
        car_number("DriverNumber").alias("driver_number"),
        F.col("TeamId").alias("team"),
        grid.alias("grid_pos"),
        finish.alias("finish_pos"),
        (grid - finish).alias("pos_gain"),
        F.col("Status").alias("status"),
        F.col("Points").cast("double").alias("points"),
        F.col("Laps").cast("double").alias("laps_completed"),
        "race_gap_s",
    )


def finishing_order(standard: DataFrame) -> DataFrame:
    """Number each event's rows by finish, then gap, then car number and abbreviation.

    Events where nobody has a finishing position are left out.
    """
    ev = Window.partitionBy(*EK)
    order = Window.partitionBy(*EK).orderBy(
        F.col("finish_pos").asc_nulls_last(),
        F.col("race_gap_s").asc_nulls_last(),
        F.col("driver_number").asc_nulls_last(),
        F.col("Abbreviation").asc_nulls_last(),
    )
    return (
        standard.withColumn("_finishers", F.count("finish_pos").over(ev))
        .where(F.col("_finishers") > 0)
        .withColumn("order_rank", F.row_number().over(order))
        .drop("_finishers")
    )


def derive_label(standard: DataFrame, target: str = "is_winner") -> DataFrame:
    """``is_winner`` = 1 for the classified winner, else 0 (no finish counts as 0)."""
    if target in standard.columns:
        return standard
    return standard.withColumn(target, F.coalesce((F.col("finish_pos") == 1).cast("int"), F.lit(0)))


def with_event_code(df: DataFrame) -> DataFrame:
    """Prepend ``event_code`` = year and round joined by '_' (unpadded)."""
    code = F.concat_ws("_", F.col("year").cast("string"), F.col("round").cast("string"))
    return df.select(code.alias("event_code"), *df.columns)


def drop_leakage(labelled: DataFrame, guard: tuple[str, ...] = LEAKAGE_COLUMNS, keep: tuple[str, ...] = EVENT_KEY) -> DataFrame:
    """Drop the outcome columns (unknown names ignored); the event columns must remain."""
    kept = [c for c in labelled.columns if c not in set(guard)]
    missing = [k for k in keep if k not in kept]
    if missing:
        raise ValueError(f"leakage guard would drop the group columns {missing}")
    return labelled.select(*kept)


def union_events(frames: list[DataFrame]) -> DataFrame:
    """Stack per-event tables whose columns differ, filling absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
