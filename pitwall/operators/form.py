"""What is known of drivers, teammates and teams before a race starts, from qualifying and earlier results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.sources.schemas import EVENT_KEY

EK = list(EVENT_KEY)
RECENT_EVENTS = 5


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def driver_form(standard: DataFrame, recent: int = RECENT_EVENTS) -> DataFrame:
    """Each race entrant's record before the race, from standardized race results.

    Starts and wins count all earlier events of the series; average finish, share
    of races without a finish and points cover the driver's latest ``recent``
    ones, and team points the team's latest, whoever drove.  Results collapse to
    one row per driver (or team) and event, so a race's own rows never count.
    """
    entrants = standard.where(F.col("Abbreviation").isNotNull())
    finish = F.col("finish_pos")
    by_driver = entrants.groupBy(*EK, "Abbreviation").agg(
        F.count(F.lit(1)).alias("n"), F.count(finish).alias("finished"), F.sum(finish).alias("places"),
        F.sum("points").alias("points"), F.coalesce(F.max((finish == 1).cast("int")), F.lit(0)).alias("won"),
    )
    in_order = Window.partitionBy("series_id", "Abbreviation").orderBy("year", "round")
    earlier, latest = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(-recent, -1)
    total = lambda c: F.sum(c).over(latest)
    drivers = by_driver.select(
        *EK, "Abbreviation", F.count(F.lit(1)).over(earlier).alias("starts_before"),
        F.coalesce(F.sum("won").over(earlier), F.lit(0)).cast("long").alias("wins_before"),
        _share(total("places"), total("finished")).alias("avg_finish_5"),
        _share(total("n") - total("finished"), total("n")).alias("no_finish_rate_5"), total("points").alias("points_5"),
    )
    by_team = standard.where(F.col("team").isNotNull()).groupBy(*EK, "team").agg(F.sum("points").alias("points"))
    latest_of_team = Window.partitionBy("series_id", "team").orderBy("year", "round").rowsBetween(-recent, -1)
    teams = by_team.select(*EK, "team", F.sum("points").over(latest_of_team).alias("team_points_5"))
    return (
        entrants.select(*EK, "Abbreviation", "driver_number", "team")
        .join(drivers, [*EK, "Abbreviation"]).join(teams, [*EK, "team"], "left")
        .select(*EK, "Abbreviation", "driver_number", "team", "starts_before", "wins_before", "avg_finish_5",
                "no_finish_rate_5", "points_5", "team_points_5")
    )


def _least_of_others(value: Column, team: WindowSpec) -> Column:
    """The smallest value among a row's teammates; ``team`` must hold one row per driver."""
    before, after = team.rowsBetween(Window.unboundedPreceding, -1), team.rowsBetween(1, Window.unboundedFollowing)
    return F.least(F.min(value).over(before), F.min(value).over(after))


def teammate_form(standard: DataFrame, quali: DataFrame) -> DataFrame:
    """Each race entrant against their teammates: qualifying and grid gaps before this race, and earlier duels won.

    ``standard`` holds standardized race results and ``quali`` the qualifying
    features.  Teammates are the other drivers of the same team and event.  A gap
    is the entrant's own value less the teammates' smallest, null if either side
    has none; grid places count from 1, as 0 is a start from the pit lane.  An
    earlier event is one duel, with the driver's smallest gap, whatever the team.
    """
    fastest = quali.select(*EK, "Abbreviation", "q_best_lap_s")
    entrants = standard.where(F.col("Abbreviation").isNotNull() & F.col("team").isNotNull()).select(
        *EK, "Abbreviation", "driver_number", "team", F.when(F.col("grid_pos") > 0, F.col("grid_pos")).alias("grid"), "finish_pos")
    team = Window.partitionBy(*EK, "team").orderBy("Abbreviation")
    measures = ("q_best_lap_s", "grid", "finish_pos")
    drivers = entrants.groupBy(*EK, "team", "Abbreviation").agg(F.min("grid").alias("grid"), F.min("finish_pos").alias("finish_pos"))
    drivers = drivers.join(fastest, [*EK, "Abbreviation"], "left").select(
        *EK, "team", "Abbreviation", *measures, *(_least_of_others(F.col(m), team).alias(f"others_{m}") for m in measures))

    # One row per driver and event; a driver's smallest gap comes from their own smallest value in a team.
    duels = drivers.groupBy(*EK, "Abbreviation").agg(
        F.min(F.col("q_best_lap_s") - F.col("others_q_best_lap_s")).alias("q"),
        F.min(F.col("finish_pos") - F.col("others_finish_pos")).alias("race"))
    earlier = Window.partitionBy("series_id", "Abbreviation").orderBy("year", "round").rowsBetween(Window.unboundedPreceding, -1)
    before = duels.select(
        *EK, "Abbreviation",
        F.count("q").over(earlier).alias("q_duels_before"), F.count_if(F.col("q") < 0).over(earlier).alias("q_wins_before"),
        F.avg("q").over(earlier).alias("q_gap_before_s"),
        F.count("race").over(earlier).alias("race_duels_before"), F.count_if(F.col("race") < 0).over(earlier).alias("race_wins_before"))
    others = drivers.select(*EK, "team", "Abbreviation", "q_best_lap_s", "others_q_best_lap_s", "others_grid")
    return (
        entrants.join(others, [*EK, "team", "Abbreviation"]).join(before, [*EK, "Abbreviation"])
        .select(*EK, "Abbreviation", "driver_number", "team",
                (F.col("q_best_lap_s") - F.col("others_q_best_lap_s")).alias("q_gap_s"),
                (F.col("grid") - F.col("others_grid")).alias("grid_gap"),
                "q_duels_before", "q_wins_before", "q_gap_before_s", "race_duels_before", "race_wins_before")
    )
