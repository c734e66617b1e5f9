"""Per-driver session features from valid laps.

Every feature family is a list of aggregate expressions over the driver's valid
laps.  The families are fused into one ``groupBy(session key, driver)`` per
session type, so the laps are shuffled once for the fences' window and the
aggregate together (the window's partitioning satisfies the aggregate's).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import duration_to_seconds, flag_to_bool
from pitwall.operators.laps import (
    DK, QUALI_MAX_S, QUALI_MIN_S, fence_bounds, valid_quali_laps, valid_race_laps, with_best_lap_flag,
)
from pitwall.sources.schemas import EVENT_KEY

# The five standard compounds, counted by exact upper-case text.
STANDARD_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

# Speed trap columns and their feature suffixes.
SPEED_TRAPS = (("SpeedST", "st"), ("SpeedFL", "fl"), ("SpeedI1", "i1"), ("SpeedI2", "i2"))


def _only(c: Column, cond: Column | None) -> Column:
    """``c`` on rows meeting ``cond`` (NULL elsewhere, which aggregates skip)."""
    return c if cond is None else F.when(cond, c)


def pace_aggs(prefix: str, x: str = "lap_time_s", cond: Column | None = None) -> dict[str, Column]:
    """Best, median, sample std (0 for one lap), interpolated p95 and mean of the 3 fastest."""
    v = _only(F.col(x), cond)
    n = F.count(v)
    fastest = F.slice(F.array_sort(F.collect_list(v)), 1, 3)
    top3_sum = F.aggregate(fastest, F.lit(0.0), lambda acc, e: acc + e)
    return {
        f"{prefix}_best_lap_s": F.min(v),
        f"{prefix}_median_pace_s": F.median(v),
        f"{prefix}_pace_std_s": F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp(v)),
        f"{prefix}_p95_s": F.percentile(v, F.lit(0.95)),
        f"{prefix}_top3_mean_s": F.when(n > 0, top3_sum / F.least(F.lit(3), n)),
    }


def speed_aggs(prefix: str, cond: Column | None = None) -> dict[str, Column]:
    return {f"{prefix}_max_speed_{s}": F.max(_only(F.col(c), cond)) for c, s in SPEED_TRAPS}


def quali_lap_stat_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Valid lap count, personal-best rate, top speeds and distinct compounds."""
    pb = flag_to_bool("IsPersonalBest").cast("double")
    out = {"q_laps": F.count(_only(F.lit(1), cond)), "q_pb_rate": F.avg(_only(pb, cond))}
    out.update(speed_aggs("q", cond))
    # size(collect_set) rather than count_distinct: several distinct aggregates in
    # one groupBy would make Spark expand the rows and shuffle them again.
    out["q_compounds_used"] = F.size(F.collect_set(_only(F.col("Compound"), cond))).cast("long")
    return out


def best_lap_compound_agg(cond: Column | None = None) -> Column:
    """Compound of the driver's fastest lap with a compound, earliest such lap first.

    Needs ``is_best`` on the rows; slower laps never contribute.
    """
    eligible = F.col("is_best") & F.col("Compound").isNotNull()
    if cond is not None:
        eligible = eligible & cond
    return F.min_by(F.col("Compound"), F.when(eligible, F.struct("LapNumber", "Compound")))


def race_lap_stat_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Valid laps with a lap number, mean sector seconds and top speeds."""
    out = {"race_laps": F.count(_only(F.col("LapNumber"), cond))}
    for i in (1, 2, 3):
        out[f"avg_sector{i}_s"] = F.avg(_only(duration_to_seconds(f"Sector{i}Time"), cond))
    out.update(speed_aggs("race", cond))
    return out


def stint_aggs(cond: Column | None = None) -> dict[str, Column]:
    stints = F.size(F.collect_set(_only(F.col("Stint"), cond))).cast("long")
    return {"stints": stints, "pit_stop_count": F.greatest(stints, F.lit(1)) - 1}


def first_last_compound_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Compound of the first and last lap (by lap number) that has one."""
    has = F.col("Compound").isNotNull()
    if cond is not None:
        has = has & cond
    order = F.when(has, F.struct(F.col("LapNumber").isNull(), F.col("LapNumber"), F.col("Compound")))
    return {
        "first_compound": F.min_by(F.col("Compound"), order),
        "last_compound": F.max_by(F.col("Compound"), order),
    }


def compound_count_aggs(cond: Column | None = None) -> dict[str, Column]:
    """Laps per standard compound; NULL for all five when no lap has a compound."""
    any_known = F.count(_only(F.col("Compound"), cond)) > 0
    hit = (lambda c: F.col("Compound") == c) if cond is None else (lambda c: (F.col("Compound") == c) & cond)
    return {f"laps_{c}": F.when(any_known, F.count_if(hit(c))) for c in STANDARD_COMPOUNDS}


def _agg(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    return df.groupBy(*DK).agg(*[e.alias(n) for n, e in aggs.items()])


def valid_quali_with_driver(quali_laps: DataFrame) -> DataFrame:
    return with_best_lap_flag(valid_quali_laps(quali_laps.where(F.col("Abbreviation").isNotNull())))


QUALI_FEATURES = (
    "q_laps", "q_best_lap_s", "q_top3_mean_s", "q_median_pace_s", "q_pace_std_s", "q_p95_s",
    "q_pb_rate", "q_max_speed_st", "q_max_speed_fl", "q_max_speed_i1", "q_max_speed_i2",
    "q_compounds_used", "q_best_compound",
)

RACE_FEATURES = (
    "race_laps", "race_best_lap_s", "race_median_pace_s", "race_pace_std_s", "race_p95_s",
    "race_top3_mean_s", "stints", "pit_stop_count", "first_compound", "last_compound",
    "laps_SOFT", "laps_MEDIUM", "laps_HARD", "laps_INTERMEDIATE", "laps_WET",
    "avg_sector1_s", "avg_sector2_s", "avg_sector3_s",
    "race_max_speed_st", "race_max_speed_fl", "race_max_speed_i1", "race_max_speed_i2",
)


def quali_features(quali_laps: DataFrame) -> DataFrame:
    """The 13 qualifying features per driver and qualifying session."""
    aggs = dict(quali_lap_stat_aggs())
    aggs.update(pace_aggs("q"))
    aggs["q_best_compound"] = best_lap_compound_agg()
    out = _agg(valid_quali_with_driver(quali_laps), aggs)
    return out.select(*DK, *QUALI_FEATURES)


def race_features(race_laps: DataFrame) -> DataFrame:
    """The 22 race features per driver and race session."""
    aggs: dict[str, Column] = {}
    aggs.update(race_lap_stat_aggs())
    aggs.update(pace_aggs("race"))
    aggs.update(stint_aggs())
    aggs.update(first_last_compound_aggs())
    aggs.update(compound_count_aggs())
    out = _agg(valid_race_laps(race_laps), aggs)
    return out.select(*DK, *RACE_FEATURES)


def race_feature_family(race_laps: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """One race feature family on its own (same rows as ``race_features``)."""
    return _agg(valid_race_laps(race_laps), aggs)


def quali_feature_family(quali_laps: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """One qualifying feature family on its own (same rows as ``quali_features``)."""
    return _agg(valid_quali_with_driver(quali_laps), aggs)


def race_aggs(cond: Column | None = None) -> dict[str, Column]:
    """All 22 race feature aggregates over rows meeting ``cond``."""
    aggs: dict[str, Column] = {}
    aggs.update(race_lap_stat_aggs(cond))
    aggs.update(pace_aggs("race", cond=cond))
    aggs.update(stint_aggs(cond))
    aggs.update(first_last_compound_aggs(cond))
    aggs.update(compound_count_aggs(cond))
    return aggs


def quali_aggs(cond: Column | None = None) -> dict[str, Column]:
    """All 13 qualifying feature aggregates over rows meeting ``cond``."""
    aggs = dict(quali_lap_stat_aggs(cond))
    aggs.update(pace_aggs("q", cond=cond))
    aggs["q_best_compound"] = best_lap_compound_agg(cond)
    return aggs


def event_driver_features(laps: DataFrame) -> DataFrame:
    """Race and qualifying features per (event, driver) in one pass over both sessions.

    ``laps`` holds the distinct Q and R laps with driver identity, seconds and
    deletion flag.  One window partitioned by (event, driver) gives the race
    fences (from race laps only) and the fastest valid qualifying lap; one
    aggregate on the same partitioning computes both feature sets with
    session-conditional expressions.  So the laps are scanned once and shuffled
    once for all features, and the result joins to race results directly.
    Features of a session type where the driver has no valid lap are NULL.
    """
    edk = list(EVENT_KEY) + ["Abbreviation"]
    w = Window.partitionBy(*edk)
    x = F.col("lap_time_s")
    is_race, is_quali = F.col("session") == "R", F.col("session") == "Q"
    lo, hi = fence_bounds(F.when(is_race, x), w)
    valid_race = is_race & ~F.col("deleted") & (x >= lo) & (x <= hi)
    valid_quali = is_quali & ~F.col("deleted") & x.between(QUALI_MIN_S, QUALI_MAX_S)
    fastest = F.min(F.when(valid_quali, x)).over(w)
    rows = (
        laps.where(F.col("Abbreviation").isNotNull())
        .withColumn("_vr", valid_race)
        .withColumn("_vq", valid_quali)
        .withColumn("is_best", F.col("_vq") & (x == fastest))
        .where(F.col("_vr") | F.col("_vq"))
    )
    vr, vq = F.col("_vr"), F.col("_vq")
    race, quali = race_aggs(vr), quali_aggs(vq)
    out = rows.groupBy(*edk).agg(
        F.count_if(vr).alias("_nr"), F.count_if(vq).alias("_nq"),
        *[e.alias(n) for n, e in race.items()], *[e.alias(n) for n, e in quali.items()],
    )
    return out.select(
        *edk,
        *[F.when(F.col("_nr") > 0, F.col(c)).alias(c) for c in RACE_FEATURES],
        *[F.when(F.col("_nq") > 0, F.col(c)).alias(c) for c in QUALI_FEATURES],
    )
