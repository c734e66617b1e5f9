"""pitwall: motor-race feature engineering, model training and score fusion on Spark.

The package turns raw timing exports (laps, session results, weather samples,
ingestion manifests, qualifying sheets and logged model scores) into per-driver
features, event-grouped training splits, MLlib classifiers, evaluation metrics and
fused rankings.  Every job is a DataFrame plan over whole tables; nothing is
looped per event on the driver.

Layout:

* ``pitwall.functions`` - column expressions that parse durations, clock times,
  flags and numbers inside the JVM.
* ``pitwall.sources`` - declared schemas, reads, landing of session tables,
  manifests and the stores for models, splits and reports.
* ``pitwall.operators`` - DataFrame-in, DataFrame-out building blocks (lap
  validity, aggregates, imputation, metrics, ensembles, preprocessing, models).
* ``pitwall.plans`` - end-to-end jobs over a folder of tables.
* ``pitwall.streaming`` - incremental rebuild of event features as new
  sessions land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
