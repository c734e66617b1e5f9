SELECT series_id, year, round, session, Time, DriverNumber, LapNumber, LapTime, Stint, Sector1Time, Sector2Time, Sector3Time,
    SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife, FreshTyre, LapStartTime, TrackStatus,
    Position, Deleted
FROM lap_times
