"""Lap-level jobs: parsing, driver identity and lap validity.

Every function keeps the session key on its rows, so one plan handles any
number of sessions; groups and windows are always keyed by session (and driver).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import car_number, duration_to_seconds, flag_to_bool
from pitwall.sources.schemas import EVENT_KEY, SESSION_KEY

# Lap duration columns and the names of their seconds.
LAP_DURATIONS = {
    "Time": "time_s",
    "LapTime": "lap_time_s",
    "Sector1Time": "sector1_s",
    "Sector2Time": "sector2_s",
    "Sector3Time": "sector3_s",
    "LapStartTime": "lap_start_s",
    "PitOutTime": "pit_out_s",
    "PitInTime": "pit_in_s",
}

# Lap flag columns and the names of their booleans.
LAP_FLAGS = {"IsPersonalBest": "is_personal_best", "FreshTyre": "fresh_tyre", "Deleted": "deleted"}

# Qualifying lap-time bounds in seconds (inclusive).
QUALI_MIN_S, QUALI_MAX_S = 30.0, 200.0
# Race lap-time clip in seconds, and the IQR multiplier of the per-driver fences.
RACE_MIN_S, RACE_MAX_S, IQR_K = 40.0, 240.0, 1.5
# Fewer timed laps than this and the fences fall back to the clip.
RACE_MIN_LAPS_FOR_FENCES = 3

SK = list(SESSION_KEY)
DK = SK + ["Abbreviation"]


def durations_to_seconds(laps: DataFrame) -> DataFrame:
    """The eight lap duration columns as seconds, one row per input row."""
    present = [c for c in LAP_DURATIONS if c in laps.columns]
    return laps.select(
        *SK, "DriverNumber", "LapNumber",
        *[duration_to_seconds(c).alias(LAP_DURATIONS[c]) for c in present],
    )


def normalize_flags(laps: DataFrame) -> DataFrame:
    """The three lap flags as non-null booleans, one row per input row."""
    present = [c for c in LAP_FLAGS if c in laps.columns]
    return laps.select(
        *SK, "DriverNumber", "LapNumber",
        *[flag_to_bool(c).alias(LAP_FLAGS[c]) for c in present],
    )


def event_driver_lookup(results: DataFrame) -> DataFrame:
    """Distinct (event, car number, abbreviation) pairs of race results.

    A number reported with two abbreviations keeps both pairs, as the results
    report them.
    """
    return (
        results.where(F.col("session") == "R")
        .select(*EVENT_KEY, car_number("DriverNumber").alias("_car"), "Abbreviation")
        .where(F.col("_car").isNotNull() & F.col("Abbreviation").isNotNull())
        .distinct()
    )


def session_driver_lookup(results: DataFrame) -> DataFrame:
    """Distinct (session, car number, abbreviation) pairs with both parts present."""
    return (
        results.select(*SK, car_number("DriverNumber").alias("driver_number"), "Abbreviation")
        .where(F.col("driver_number").isNotNull() & F.col("Abbreviation").isNotNull())
        .distinct()
    )


def harmonize_driver(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Give every lap an ``Abbreviation``.

    A lap keeps its own ``Driver`` text unless its whole session lacks one; such
    sessions are matched by car number to the same event's race results, which
    serve both the qualifying and the race laps.  A number with two
    abbreviations yields two rows; no match yields one row with NULL.

    The per-session check is a tiny aggregate joined back, and the lookup is
    one row per race entrant, so both joins are small-side joins that adaptive
    execution can broadcast when their measured size allows.
    """
    has_driver = laps.groupBy(*SK).agg(
        F.max(F.col("Driver").isNotNull()).alias("_session_has_driver")
    )
    tagged = laps.join(has_driver, SK, "left").withColumn("_car", car_number("DriverNumber"))
    needs = ~F.col("_session_has_driver")
    lookup = event_driver_lookup(results).withColumnRenamed("Abbreviation", "_looked_up")
    cond = [tagged[k] == lookup[k] for k in EVENT_KEY] + [tagged["_car"] == lookup["_car"], needs]
    joined = tagged.join(lookup, cond, "left")
    out = joined.select(
        *[tagged[c] for c in laps.columns],
        F.when(needs, F.col("_looked_up")).otherwise(tagged["Driver"]).alias("Abbreviation"),
    )
    return out


def attach_session_driver(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Attach ``Abbreviation`` to processed laps through the same session's results.

    Qualifying laps use qualifying results and race laps race results.  A number
    with two abbreviations yields two rows; no match yields NULL.
    """
    lookup = session_driver_lookup(results).withColumnRenamed("driver_number", "_car")
    base = laps.drop("Abbreviation") if "Abbreviation" in laps.columns else laps
    return base.withColumn("_car", car_number("DriverNumber")).join(lookup, SK + ["_car"], "left").drop("_car")


def unmatched_lap_counts(attached: DataFrame) -> DataFrame:
    """Per session, how many laps found no driver in the results."""
    return attached.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(F.col("Abbreviation").isNull()).alias("laps_without_driver"),
    )


def _lap_seconds(laps: DataFrame) -> DataFrame:
    return laps.withColumn("lap_time_s", duration_to_seconds("LapTime")).withColumn(
        "deleted", flag_to_bool("Deleted")
    )


# Lap columns the feature jobs read.
FEATURE_LAP_COLUMNS = (
    "Driver", "DriverNumber", "LapNumber", "LapTime", "Deleted", "IsPersonalBest", "Compound", "Stint",
    "Sector1Time", "Sector2Time", "Sector3Time", "SpeedST", "SpeedFL", "SpeedI1", "SpeedI2",
)


# Laps, or weather samples, a task of the feature jobs holds at once.
LAPS_PER_TASK = 50_000


def deal_by_event(rows: DataFrame, n_rows: int) -> DataFrame:
    """Laps or weather samples partitioned by event, in at least the session's number of partitions."""
    return deal(rows, n_rows, LAPS_PER_TASK, *EVENT_KEY)


def deal(rows: DataFrame, n_rows: int, per_task: int, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys``, in at least the session's number of partitions.

    If they are too many for one task the number is given, as adaptive execution
    would otherwise merge partitions by their compressed size, a fraction of what
    the windows, sorts and aggregates over them hold.
    """
    parts = -(-n_rows // per_task)
    if parts <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def feature_laps(laps: DataFrame, results: DataFrame, *sessions: str) -> DataFrame:
    """Distinct laps of the given session types with driver identity, seconds and deletion flag.

    The pruned laps are dealt out once, by event.  Everything after that runs on
    this partitioning: dropping exact repeats, finding the sessions without
    drivers, matching their car numbers to the event's race results, and the
    windows and aggregates of the feature jobs, which are keyed by event and more.
    """
    cols = SK + [c for c in FEATURE_LAP_COLUMNS if c in laps.columns]
    rows = deal_by_event(laps.where(F.col("session").isin(*sessions)).select(*cols), laps.count()).distinct()
    named = F.max(F.col("Driver").isNotNull()).over(Window.partitionBy(*SK))
    # One row per event keeps the join on the laps' partitioning; an event has a few dozen entrants.
    entrants = event_driver_lookup(results).groupBy(*EVENT_KEY).agg(
        F.collect_list(F.struct("_car", "Abbreviation")).alias("_entrants"))
    matched = F.transform(F.filter("_entrants", lambda e: e["_car"] == F.col("_number")), lambda e: e["Abbreviation"])
    names = F.when(F.col("_named"), F.array("Driver")).otherwise(matched)
    joined = rows.withColumn("_named", named).withColumn("_number", car_number("DriverNumber")).join(
        entrants, list(EVENT_KEY), "left")
    return _lap_seconds(joined.select(*cols, F.explode_outer(names).alias("Abbreviation")))


def qualifying_and_race_laps(laps: DataFrame, results: DataFrame) -> DataFrame:
    """The feature laps of qualifying and race sessions."""
    return feature_laps(laps, results, "Q", "R")


def session_laps(laps: DataFrame, results: DataFrame, session: str) -> DataFrame:
    """The feature laps of one session type."""
    return feature_laps(laps, results, session)


def valid_quali_laps(quali_laps: DataFrame) -> DataFrame:
    """Qualifying laps that count: not deleted, lap seconds within [30, 200]."""
    return quali_laps.where(
        ~F.col("deleted") & F.col("lap_time_s").between(QUALI_MIN_S, QUALI_MAX_S)
    )


def with_best_lap_flag(valid_laps: DataFrame) -> DataFrame:
    """Flag laps equal to the driver's fastest valid lap of the session (all ties flagged)."""
    w = Window.partitionBy(*DK)
    return valid_laps.withColumn("is_best", F.col("lap_time_s") == F.min("lap_time_s").over(w))


def fence_bounds(x: Column, w: Window) -> tuple[Column, Column]:
    """Lower and upper lap-time fences of ``x`` over window ``w`` (NULL values skipped).

    With at least three timed laps: the interpolated quartiles widened by 1.5
    IQR, clipped to [40, 240]; with fewer, [40, 240].
    """
    quartiles = F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).over(w)
    timed = F.count(x).over(w)
    q1, q3 = quartiles.getItem(0), quartiles.getItem(1)
    iqr = q3 - q1
    enough = timed >= RACE_MIN_LAPS_FOR_FENCES
    lo = F.when(enough, F.greatest(F.lit(RACE_MIN_S), q1 - F.lit(IQR_K) * iqr)).otherwise(F.lit(RACE_MIN_S))
    hi = F.when(enough, F.least(F.lit(RACE_MAX_S), q3 + F.lit(IQR_K) * iqr)).otherwise(F.lit(RACE_MAX_S))
    return lo, hi


def race_fences(race_laps: DataFrame) -> DataFrame:
    """Per-driver lap-time fences from all timed laps, deleted ones included.

    The quartiles are window aggregates over the driver's session laps, a group
    whose size is bounded by the race length.
    """
    lo, hi = fence_bounds(F.col("lap_time_s"), Window.partitionBy(*DK))
    return race_laps.withColumn("fence_lo", lo).withColumn("fence_hi", hi)


def valid_race_laps(race_laps: DataFrame) -> DataFrame:
    """Representative race laps of drivers with identity: not deleted and inside the fences."""
    fenced = race_fences(race_laps.where(F.col("Abbreviation").isNotNull()))
    x: Column = F.col("lap_time_s")
    return fenced.where(~F.col("deleted") & (x >= F.col("fence_lo")) & (x <= F.col("fence_hi")))
