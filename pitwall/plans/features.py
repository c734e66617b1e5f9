"""The event feature table and its parts, over a folder of raw tables.

``build_feature_table`` is the flagship plan: for every event at once it joins
the standardized race results to per-driver race and qualifying features and to
the event's race and qualifying weather.  Laps are shuffled by session and
driver, weather by event, results by event; the joins are between aggregates,
so nothing lap-sized is ever joined twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import form as fm
from pitwall.operators import lap_features as lf
from pitwall.operators import laps as lp
from pitwall.operators import results as rs
from pitwall.operators import weather as wx
from pitwall.sources.schemas import EVENT_KEY, SESSION_KEY
from pitwall.sources.tables import read_table

EK = list(EVENT_KEY)
SK = list(SESSION_KEY)
DK = SK + ["Abbreviation"]

# Race results that a task joins to their features at once.
ENTRANTS_PER_TASK = 20_000

WEATHER_FEATURES = tuple(f"wx_r_{c}" for c in wx.SUMMARY_COLUMNS) + tuple(
    f"wx_q_{c}" for c in wx.SUMMARY_COLUMNS
)
FEATURE_TABLE_COLUMNS = (
    ("event_code",) + tuple(EVENT_KEY) + rs.RESULT_COLUMNS + lf.RACE_FEATURES + lf.QUALI_FEATURES + WEATHER_FEATURES
)


def _laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lap_times")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_results")


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_samples")


def event_weather_wide(weather: DataFrame) -> DataFrame:
    """Per event with any race or qualifying sample: ``wx_r_*`` and ``wx_q_*`` columns."""
    samples = wx.distinct_samples(weather).where(F.col("session").isin("R", "Q"))
    return samples.groupBy(*EK).agg(
        *wx.weather_aggs(F.col("session") == "R", "wx_r_"),
        *wx.weather_aggs(F.col("session") == "Q", "wx_q_"),
    )


def build_feature_table(laps: DataFrame, results: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per race result with its race, qualifying and weather features (102 columns + series)."""
    # Each join follows the partitions of one dealt side, so their number grows with the results.
    n, edk = results.count(), EK + ["Abbreviation"]
    standard = rs.standardize_results(lp.deal(rs.race_rows(results), n, ENTRANTS_PER_TASK, *EK))
    drivers = lf.event_driver_features(lp.qualifying_and_race_laps(laps, results))
    with_weather = standard.join(event_weather_wide(weather), EK, "left")
    joined = with_weather.join(lp.deal(drivers, n, ENTRANTS_PER_TASK, *edk), edk, "left")
    return rs.with_event_code(joined).select(*FEATURE_TABLE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.  Each takes (spark, data_dir).
# ---------------------------------------------------------------------------


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event feature table for every event with race results."""
    return build_feature_table(_laps(spark, data_dir), _results(spark, data_dir), _weather(spark, data_dir))


def durations_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap duration columns as seconds, one row per lap row."""
    return lp.durations_to_seconds(_laps(spark, data_dir))


def seconds_to_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap times in seconds rendered back into duration text."""
    from pitwall.functions import duration_to_seconds, seconds_to_duration

    laps = _laps(spark, data_dir).select(*SK, "DriverNumber", "LapNumber", duration_to_seconds("LapTime").alias("lap_time_s"))
    return laps.withColumn("lap_time_text", seconds_to_duration("lap_time_s"))


def normalize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap flags as booleans, one row per lap row."""
    return lp.normalize_flags(_laps(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result car numbers and classified positions as numbers."""
    return rs.coerce_numeric(_results(spark, data_dir))


def standardize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten standard result columns of every race row."""
    return rs.standardize_results(rs.race_rows(_results(spark, data_dir)))


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race time and gap to the event's fastest race time per race row."""
    race = rs.gap_to_leader(rs.race_rows(_results(spark, data_dir)))
    return race.select(*EK, "DriverNumber", "Abbreviation", "race_time_s", "race_gap_s")


def finishing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's race results numbered in finishing order."""
    std = rs.standardize_results(rs.race_rows(_results(spark, data_dir)))
    return rs.finishing_order(std).select(
        *EK, "Abbreviation", "driver_number", "finish_pos", "race_gap_s", F.col("order_rank").cast("int")
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race entrant's and their team's record before the race."""
    return fm.driver_form(rs.standardize_results(rs.race_rows(_results(spark, data_dir))))


def teammate_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race entrant's gaps to their teammates before the start, and earlier duels won."""
    return fm.teammate_form(rs.standardize_results(rs.race_rows(_results(spark, data_dir))), quali_features(spark, data_dir))


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race results labelled with ``is_winner``."""
    std = rs.derive_label(rs.standardize_results(rs.race_rows(_results(spark, data_dir))))
    return std.select(*EK, "Abbreviation", "driver_number", "finish_pos", "is_winner")


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled race results without the columns that reveal the outcome."""
    std = rs.derive_label(rs.standardize_results(rs.race_rows(_results(spark, data_dir))))
    return rs.drop_leakage(rs.with_event_code(std))


def driver_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct car number and abbreviation pairs per session."""
    return lp.session_driver_lookup(_results(spark, data_dir))


def harmonize_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap row with its driver abbreviation."""
    out = lp.harmonize_driver(_laps(spark, data_dir), _results(spark, data_dir))
    return out.select(*SK, "DriverNumber", "LapNumber", "Abbreviation")


def attach_session_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed laps with abbreviations from the same session's results."""
    from pitwall.sources.landing import LAP_COLUMNS

    import uuid

    from pitwall.session import store_root

    laps = _laps(spark, data_dir).select(*SK, *LAP_COLUMNS)
    out = lp.attach_session_driver(laps, _results(spark, data_dir)).select(*SK, "DriverNumber", "LapNumber", "Abbreviation")
    report = store_root(spark, "reports", uuid.uuid4().hex, "laps_without_driver")
    lp.unmatched_lap_counts(out).write.mode("overwrite").parquet(report)
    return out


def valid_quali_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying laps that count, with their driver (NULL when unmatched)."""
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "Q")
    return lp.valid_quali_laps(laps).select(*DK, "LapNumber", "lap_time_s")


def valid_race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative race laps with the driver's fences."""
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "R")
    return lp.valid_race_laps(laps).select(*DK, "LapNumber", "lap_time_s", "fence_lo", "fence_hi")


def best_lap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid qualifying laps flagged when they equal the driver's fastest."""
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "Q")
    return lf.valid_quali_with_driver(laps).select(*DK, "LapNumber", "lap_time_s", "is_best")


def _race_family(spark: SparkSession, data_dir: str, aggs: dict) -> DataFrame:
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "R")
    return lf.race_feature_family(laps, aggs).select(*DK, *aggs.keys())


def _quali_family(spark: SparkSession, data_dir: str, aggs: dict) -> DataFrame:
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "Q")
    return lf.quali_feature_family(laps, aggs).select(*DK, *aggs.keys())


def pace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's clean race pace per race."""
    return _race_family(spark, data_dir, lf.pace_aggs("race"))


def race_lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: valid laps, mean sectors and top speeds."""
    return _race_family(spark, data_dir, lf.race_lap_stat_aggs())


def stint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: stints seen and pit stops."""
    return _race_family(spark, data_dir, lf.stint_aggs())


def first_last_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: first and last compound run."""
    return _race_family(spark, data_dir, lf.first_last_compound_aggs())


def compound_lap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and race: valid laps per standard compound."""
    return _race_family(spark, data_dir, lf.compound_count_aggs())


def quali_lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and qualifying session: lap count, personal-best rate, speeds, compounds."""
    return _quali_family(spark, data_dir, lf.quali_lap_stat_aggs())


def best_lap_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and qualifying session: compound of the fastest valid lap."""
    return _quali_family(spark, data_dir, {"q_best_compound": lf.best_lap_compound_agg()})


def quali_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 qualifying features per driver and qualifying session."""
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "Q")
    return lf.quali_features(laps)


def race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 race features per driver and race."""
    laps = lp.session_laps(_laps(spark, data_dir), _results(spark, data_dir), "R")
    return lf.race_features(laps)


def weather_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: mean, std, min and max of the weather measures."""
    aggs = wx.numeric_aggs()
    return wx.session_weather(_weather(spark, data_dir), aggs).select(*SK, *wx.NUMERIC_COLUMNS)


def weather_rain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: samples, time covered and rain."""
    return wx.session_weather(_weather(spark, data_dir), wx.coverage_aggs()).select(*SK, *wx.COVERAGE_COLUMNS)


def wind_circular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: circular mean wind direction."""
    return wx.session_weather(_weather(spark, data_dir), wx.wind_aggs()).select(*SK, *wx.WIND_COLUMNS)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column summary of every session seen in laps, results or weather."""
    sessions = (
        _laps(spark, data_dir).select(*SK)
        .union(_results(spark, data_dir).select(*SK))
        .union(_weather(spark, data_dir).select(*SK))
    )
    return wx.weather_summary(_weather(spark, data_dir), sessions).select(*SK, *wx.SUMMARY_COLUMNS)


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event with race results: race and qualifying weather side by side."""
    events = _results(spark, data_dir).where(F.col("session") == "R").select(*EK).distinct()
    return events.join(event_weather_wide(_weather(spark, data_dir)), EK, "left").select(*EK, *WEATHER_FEATURES)


def incremental_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store incrementally: a first pass builds every event, a second finds nothing new.

    Returns the stored feature table, which equals a full build.
    """
    import uuid

    from pitwall.session import store_root
    from pitwall.streaming.incremental import incremental_feature_build as build

    out = store_root(spark, "features", uuid.uuid4().hex)
    laps, results, weather = _laps(spark, data_dir), _results(spark, data_dir), _weather(spark, data_dir)
    build(spark, laps, results, weather, out)
    return build(spark, laps, results, weather, out)


def write_feature_table(table: DataFrame, path: str, csv_path: str | None = None) -> None:
    """Store the feature table partitioned by series and year (one write serves every event),
    optionally also as one CSV export."""
    table.repartition("series_id", "year").write.mode("overwrite").partitionBy("series_id", "year").parquet(path)
    if csv_path:
        table.write.mode("overwrite").option("header", "true").csv(csv_path)
