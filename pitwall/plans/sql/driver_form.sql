WITH std AS (
    SELECT DISTINCT * FROM session_results WHERE session = 'R'
),
rows AS (
    SELECT series_id, year, round, Abbreviation,
        TRY_CAST(TRY_CAST(trim(DriverNumber) AS DOUBLE) AS INTEGER) AS driver_number,
        TeamId AS team, TRY_CAST(trim(ClassifiedPosition) AS DOUBLE) AS finish_pos, Points AS points
    FROM std
),
driver_events AS (
    SELECT DISTINCT series_id, Abbreviation, year, round FROM rows WHERE Abbreviation IS NOT NULL
),
driver_before AS (
    SELECT e.*, p.year AS p_year, p.round AS p_round,
        row_number() OVER (PARTITION BY e.series_id, e.Abbreviation, e.year, e.round ORDER BY p.year DESC, p.round DESC) AS k
    FROM driver_events e JOIN driver_events p
        ON p.series_id = e.series_id AND p.Abbreviation = e.Abbreviation AND (p.year < e.year OR p.year = e.year AND p.round < e.round)
),
driver_stats AS (
    SELECT b.series_id, b.Abbreviation, b.year, b.round,
        count(DISTINCT b.k) AS starts_before,
        count(DISTINCT CASE WHEN r.finish_pos = 1 THEN b.k END) AS wins_before,
        avg(r.finish_pos) FILTER (b.k <= 5) AS avg_finish_5,
        avg(CASE WHEN r.finish_pos IS NULL THEN 1.0 ELSE 0.0 END) FILTER (b.k <= 5) AS no_finish_rate_5,
        sum(r.points) FILTER (b.k <= 5) AS points_5
    FROM driver_before b JOIN rows r
        ON r.series_id = b.series_id AND r.Abbreviation = b.Abbreviation AND r.year = b.p_year AND r.round = b.p_round
    GROUP BY ALL
),
team_events AS (
    SELECT DISTINCT series_id, team, year, round FROM rows WHERE team IS NOT NULL
),
team_before AS (
    SELECT e.*, p.year AS p_year, p.round AS p_round,
        row_number() OVER (PARTITION BY e.series_id, e.team, e.year, e.round ORDER BY p.year DESC, p.round DESC) AS k
    FROM team_events e JOIN team_events p
        ON p.series_id = e.series_id AND p.team = e.team AND (p.year < e.year OR p.year = e.year AND p.round < e.round)
),
team_stats AS (
    SELECT b.series_id, b.team, b.year, b.round, sum(r.points) AS team_points_5
    FROM team_before b JOIN rows r
        ON r.series_id = b.series_id AND r.team = b.team AND r.year = b.p_year AND r.round = b.p_round
    WHERE b.k <= 5
    GROUP BY ALL
)
SELECT r.series_id, r.year, r.round, r.Abbreviation, r.driver_number, r.team,
    coalesce(d.starts_before, 0) AS starts_before, coalesce(d.wins_before, 0) AS wins_before,
    d.avg_finish_5, d.no_finish_rate_5, d.points_5, t.team_points_5
FROM rows r
LEFT JOIN driver_stats d USING (series_id, Abbreviation, year, round)
LEFT JOIN team_stats t ON t.series_id = r.series_id AND t.team = r.team AND t.year = r.year AND t.round = r.round
WHERE r.Abbreviation IS NOT NULL
