"""DataFrame-in, DataFrame-out building blocks.

* ``laps`` - lap parsing, driver identity and lap validity.
* ``lap_features`` - per-driver qualifying and race features.
* ``weather`` - per-session and per-event weather summaries.
* ``results`` - standard result columns, gaps, ordering and labels.
* ``impute`` - group-median filling of results and laps.
* ``quali_sheet`` - qualifying sheets for scoring upcoming events.
* ``scores`` - logged scores, ranks, rescaling and top-k picks.
* ``metrics`` - classification and per-race ranking metrics.
* ``ensemble`` - ensemble weights and score fusion.
* ``calibration`` - Platt and isotonic calibration fits.
* ``prefix`` - distributed running counts and global numbering.
* ``preprocess`` - event-grouped splits and train-only feature statistics.
* ``models`` - MLlib estimators and their presets.
"""
