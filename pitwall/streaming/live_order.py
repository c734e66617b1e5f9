"""Every race's current order, kept up to date while laps arrive.

A streaming aggregate holds one row per car.  Everything it holds is the same
for any order of arrival and for repeated rows, so laps may come late, and a
stopped stream goes on from its checkpoint without losing or doubling any.
Each micro-batch orders only the races whose cars changed, and adds them to a
store from which readers take every race's latest order.

The aggregate keeps a row for every car ever timed, as a lap may come at any
time.  For long histories set ``spark.sql.streaming.stateStore.providerClass``
to Spark's RocksDB provider, which holds them on disk.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import car_number, duration_to_seconds
from pitwall.session import store_root
from pitwall.sources.schemas import EVENT_KEY, LAP_TIMES
from pitwall.sources.stores import file_identity
from pitwall.sources.tables import read_table, table_path
from pitwall.sources.versions import add_batch, read_latest

EK = list(EVENT_KEY)
CAR = [*EK, "driver_number"]
STANDING = ["laps", "time_s", "best_lap_s", "pit_stops"]
ORDER_SCHEMA = T.StructType([
    *(LAP_TIMES[c] for c in EK),
    *(T.StructField(c, t()) for c, t in {
        "driver_number": T.IntegerType, "position": T.IntegerType, "laps": T.DoubleType, "time_s": T.DoubleType,
        "laps_down": T.DoubleType, "gap_s": T.DoubleType, "best_lap_s": T.DoubleType, "pit_stops": T.LongType}.items()),
])
# Files of a backlog read at once.
FILES_A_BATCH = 1000


def car_standings(laps: DataFrame) -> DataFrame:
    """One row per race and car: laps done, session time at the last of them, best lap and pit stops.

    ``laps`` may be a stream.  Deleted laps count; laps without a readable car number don't.
    """
    number = F.col("LapNumber")
    # The greatest lap, and of its rows the smallest time; a null time ranks below all others.
    last = F.max(F.struct(number.alias("lap"), (-duration_to_seconds("Time")).alias("time")))
    stops = F.collect_set(F.when(duration_to_seconds("PitInTime").isNotNull(), number))
    cars = laps.where(F.col("session") == "R").withColumn("driver_number", car_number("DriverNumber")).where("driver_number IS NOT NULL")
    return cars.groupBy(*CAR).agg(
        last.alias("last"), F.min(duration_to_seconds("LapTime")).alias("best_lap_s"), stops.alias("stops"),
    ).select(*CAR, F.col("last.lap").alias("laps"), (-F.col("last.time")).alias("time_s"), "best_lap_s",
             F.size("stops").cast("long").alias("pit_stops"))


def race_order(cars: DataFrame) -> DataFrame:
    """Positions and gaps within each race: most laps first, then the smallest time, then car number."""
    order = Window.partitionBy(*EK).orderBy(F.desc("laps"), F.asc_nulls_last("time_s"), "driver_number")
    leader = F.first(F.struct("laps", "time_s")).over(order)
    ranked = cars.select(*CAR, *STANDING, F.row_number().over(order).alias("position"), leader.alias("leader"))
    down = F.col("leader.laps") - F.col("laps")
    gap = F.when(down == 0, F.col("time_s") - F.col("leader.time_s"))
    return ranked.withColumn("laps_down", down).withColumn("gap_s", gap).select(*ORDER_SCHEMA.fieldNames())


def read_order(spark: SparkSession, path: str) -> DataFrame:
    """The current order of every race in the store."""
    return read_latest(spark, path, ORDER_SCHEMA, EK)


def follow_races(spark: SparkSession, laps_path: str, out_path: str, stream_checkpoint: str,
                 files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Bring the order store at ``out_path`` up to date with all lap files that have arrived; return it.

    ``laps_path`` may hold wildcards.  Files must not change once they are there.
    """
    laps = spark.readStream.schema(LAP_TIMES).option("maxFilesPerTrigger", files_a_batch).parquet(laps_path)

    def update(changed: DataFrame, batch_id: int) -> None:
        # The state is read and updated once, though the rows are used twice.
        changed = changed.persist()
        races = changed.select(*EK).distinct()
        unchanged = read_order(spark, out_path).join(races, EK, "left_semi").join(changed, CAR, "left_anti")
        cars = changed.unionByName(unchanged.select(*CAR, *STANDING))
        add_batch(race_order(cars), out_path, EK)
        changed.unpersist()

    query = (
        car_standings(laps).writeStream.outputMode("update").foreachBatch(update)
        .option("checkpointLocation", stream_checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_order(spark, out_path)


def live_race_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race's order once all laps of the folder have arrived; a stopped run over the same files goes on."""
    files = sorted(file_identity(spark, x) for x in read_table(spark, data_dir, "lap_times").inputFiles())
    root = store_root(spark, "live_order", hashlib.sha256("\n".join(files).encode()).hexdigest()[:32])
    # A pattern, as a stream reads a folder or whatever matches, but no single file.
    source = table_path(data_dir, "lap_times").removesuffix("t") + "[t]"
    return follow_races(spark, source, os.path.join(root, "order"), os.path.join(root, "stream"))
