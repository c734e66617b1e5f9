SELECT series_id, year, round, session, Abbreviation, DriverNumber, TeamId, Position, ClassifiedPosition, GridPosition,
    Q1, Q2, Q3, Time AS RaceTime, Status, Points, Laps
FROM session_results
