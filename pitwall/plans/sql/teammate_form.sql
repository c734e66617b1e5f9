WITH results AS (
    SELECT DISTINCT * FROM session_results WHERE session = 'R'
),
entrants AS (
    SELECT series_id, year, round, Abbreviation, TeamId AS team,
        TRY_CAST(TRY_CAST(trim(DriverNumber) AS DOUBLE) AS INTEGER) AS driver_number,
        CASE WHEN GridPosition > 0 THEN GridPosition END AS grid, TRY_CAST(trim(ClassifiedPosition) AS DOUBLE) AS finish
    FROM results WHERE Abbreviation IS NOT NULL AND TeamId IS NOT NULL
),
quali_laps AS (
    SELECT DISTINCT series_id, year, round, Driver, TRY_CAST(trim(DriverNumber) AS DOUBLE) AS car, LapNumber,
        regexp_extract(trim(LapTime), '^0 days (\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', ['h', 'm', 's']) AS clock,
        coalesce(lower(trim(Deleted)) IN ('true', '1', 't', 'yes', 'y'), false) AS is_deleted
    FROM lap_times WHERE session = 'Q'
),
named_sessions AS (
    SELECT series_id, year, round, bool_or(Driver IS NOT NULL) AS named FROM quali_laps GROUP BY ALL
),
cars AS (
    SELECT DISTINCT series_id, year, round, TRY_CAST(trim(DriverNumber) AS DOUBLE) AS car, Abbreviation
    FROM session_results WHERE session = 'R' AND Abbreviation IS NOT NULL
),
timed AS (
    SELECT l.series_id, l.year, l.round, CASE WHEN n.named THEN l.Driver ELSE c.Abbreviation END AS Abbreviation,
        TRY_CAST(clock.h AS DOUBLE) * 3600 + TRY_CAST(clock.m AS DOUBLE) * 60 + TRY_CAST(clock.s AS DOUBLE) AS lap_s
    FROM quali_laps l JOIN named_sessions n USING (series_id, year, round)
    LEFT JOIN cars c ON NOT n.named AND c.series_id = l.series_id AND c.year = l.year AND c.round = l.round AND c.car = l.car
    WHERE NOT l.is_deleted
),
fastest AS (
    SELECT series_id, year, round, Abbreviation, min(lap_s) AS q
    FROM timed WHERE Abbreviation IS NOT NULL AND lap_s BETWEEN 30 AND 200 GROUP BY ALL
),
rows AS (
    SELECT row_number() OVER () AS id, e.*, f.q FROM entrants e LEFT JOIN fastest f USING (series_id, year, round, Abbreviation)
),
gaps AS (
    SELECT a.id, any_value(a.q) - min(b.q) AS q_gap, any_value(a.grid) - min(b.grid) AS grid_gap,
        any_value(a.finish) - min(b.finish) AS race_gap
    FROM rows a JOIN rows b
        ON a.series_id = b.series_id AND a.year = b.year AND a.round = b.round AND a.team = b.team AND a.Abbreviation <> b.Abbreviation
    GROUP BY a.id
),
duels AS (
    SELECT series_id, year, round, Abbreviation, min(q_gap) AS q_gap, min(race_gap) AS race_gap
    FROM rows JOIN gaps USING (id) GROUP BY ALL
)
SELECT r.series_id, r.year, r.round, r.Abbreviation, r.driver_number, r.team,
    any_value(g.q_gap) AS q_gap_s, any_value(g.grid_gap) AS grid_gap,
    count(d.q_gap) AS q_duels_before, count(*) FILTER (d.q_gap < 0) AS q_wins_before, avg(d.q_gap) AS q_gap_before_s,
    count(d.race_gap) AS race_duels_before, count(*) FILTER (d.race_gap < 0) AS race_wins_before
FROM rows r LEFT JOIN gaps g USING (id)
LEFT JOIN duels d ON d.series_id = r.series_id AND d.Abbreviation = r.Abbreviation AND (d.year, d.round) < (r.year, r.round)
GROUP BY r.id, r.series_id, r.year, r.round, r.Abbreviation, r.driver_number, r.team
