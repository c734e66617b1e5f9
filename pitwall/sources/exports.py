"""Reading and landing sessions as exported: CSV files whose headers differ.

A session's files lie in ``.../{series_id}/{year}_{round}_{session}/`` and are called
``laps.csv``, ``results.csv``, ``weather.csv`` and ``manifest.csv``.  Values are taken
by column name, so the order of columns, further columns and missing optional ones
don't matter.  A field with commas, quotes or line breaks is in double quotes, inner
quotes doubled; an empty field is null.
"""

from __future__ import annotations

import csv
import io
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.landing import LANDED_TABLES, replace_sessions
from pitwall.sources.manifest import normalize_path, scan_manifest
from pitwall.sources.schemas import MANIFEST_REQUIRED, SESSION_KEY
from pitwall.sources.stores import new_attempt

SK = list(SESSION_KEY)

# Columns of each kind of file, without the session key that the path gives.
FILE_COLUMNS = {t: [c for c in schema.fieldNames() if c not in SK] for t, (_, schema) in LANDED_TABLES.items()}
FILE_COLUMNS["manifest"] = list(MANIFEST_REQUIRED)
# Names that some exporters use instead.
OTHER_NAMES = {"results": {"RaceTime": "Time"}}
# A file is of no use unless it has a column of each group.
NEEDED = {
    "manifest": [{c} for c in MANIFEST_REQUIRED],
    "results": [{"Abbreviation"}, {"DriverNumber"}],
    "laps": [{"Driver", "DriverNumber"}],
    "weather": [],
}

PARSED = ("series_id long, path string, table string, kind string, line long, record array<string>, "
          "n_rows long, n_bad long, missing array<string>")


def parse_file(table: str, content: str | None) -> tuple[list[str], list[tuple[int, list[str | None]]] | None, list[tuple[int, list[str]]]]:
    """(missing columns, good records, bad records) of one file; good records are None if it can't be read.

    Good records have as many fields as the header and hold the columns of
    FILE_COLUMNS in order; each record comes with its number in the file.
    """
    columns, names = FILE_COLUMNS.get(table, []), OTHER_NAMES.get(table, {})
    records = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    header = next((r for r in records if r), [])
    place: dict[str, int] = {}
    for i, name in enumerate(header):
        place.setdefault(names.get(name, name), i)
    missing = sorted(c for c in columns if c not in place)
    if not header or table not in NEEDED or not all(any(c in place for c in group) for group in NEEDED[table]):
        return missing, None, []
    good, bad = [], []
    at = [place.get(c) for c in columns]
    for number, record in enumerate((r for r in records if r), 1):
        if len(record) == len(header):
            good.append((number, [(record[i] or None) if i is not None else None for i in at]))
        else:
            bad.append((number, record))
    return missing, good, bad


def parse_files(files: DataFrame) -> DataFrame:
    """Files (series_id, path, content) as rows of PARSED, by ``kind``.

    ``row`` is a good record, ``bad`` one with too few or too many fields as it
    stands, and ``readable`` or ``unreadable`` stands for the file itself with its
    counts and missing columns.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for series, path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table = path.rsplit("/", 1)[-1].removesuffix(".csv")
                missing, good, bad = parse_file(table, content)
                kinds = ["unreadable" if good is None else "readable"] + ["row"] * len(good or []) + ["bad"] * len(bad)
                records = [(None, None), *(good or []), *bad]
                empty = [None] * (len(kinds) - 1)
                yield pa.record_batch([
                    pa.array([series] * len(kinds), pa.int64()), pa.array([path] * len(kinds)), pa.array([table] * len(kinds)),
                    pa.array(kinds), pa.array([r[0] for r in records], pa.int64()), pa.array([r[1] for r in records], pa.list_(pa.string())),
                    pa.array([len(good or []), *empty], pa.int64()), pa.array([len(bad), *empty], pa.int64()),
                    pa.array([missing, *empty], pa.list_(pa.string())),
                ], [f.name for f in schema.fields])

    schema = files.sparkSession.createDataFrame([], PARSED).schema
    return files.select(F.col("series_id").cast("long"), normalize_path("path"), "content").mapInArrow(parsed, schema)


def session_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The good records of laps, results or weather under the table's schema; values of a wrong type are null."""
    _, schema = LANDED_TABLES[table]
    part = lambda i: F.regexp_extract("path", r"(\d+)_(\d+)_([^/]+)/[^/]+$", i)
    keys = {"series_id": F.col("series_id"), "year": part(1), "round": part(2), "session": part(3)}
    place = {c: i for i, c in enumerate(FILE_COLUMNS[table])}
    value = lambda f: keys[f.name] if f.name in keys else F.col("record")[place[f.name]]
    rows = parsed.where((F.col("kind") == "row") & (F.col("table") == table))
    return rows.select(*(value(f).try_cast(f.dataType).alias(f.name) for f in schema.fields))


def stitched_manifest(parsed: DataFrame) -> DataFrame:
    """The records of all readable manifest files, exact repeats included."""
    types = {"year": "int", "round": "int", "rows": "long"}
    rows = parsed.where("kind = 'row' AND table = 'manifest'")
    return rows.select("series_id", *(
        (F.col("record")[i].try_cast("double").try_cast(types[c]) if c in types else F.col("record")[i]).alias(c) for i, c in enumerate(FILE_COLUMNS["manifest"])))


def exported_files(spark: SparkSession, root: str) -> DataFrame:
    """(series_id, path, content) of all CSV files under ``root``, which holds one folder per series."""
    files = spark.read.text(f"{root.rstrip('/')}/*/*/*.csv", wholetext=True)
    path = F.col("_metadata.file_path")
    return files.select(F.regexp_extract(path, r"/(\d+)/[^/]+/[^/]+$", 1).cast("long").alias("series_id"), path.alias("path"), F.col("value").alias("content"))


def read_exports(spark: SparkSession, root: str, table: str, manifest: DataFrame | None = None) -> DataFrame:
    """The rows of ``laps``, ``results`` or ``weather`` of all exported sessions, under the table's schema.

    With a manifest, only sessions that it lists with this table count.  Files
    that can't be read give no rows; ``land_exports`` names them.
    """
    files = exported_files(spark, root).where(F.col("path").endswith(f"/{table}.csv"))
    rows = session_rows(parse_files(files), table)
    if manifest is None:
        return rows
    listed = scan_manifest(manifest).where(F.col("table") == table).select(*SK).distinct()
    return rows.join(listed, SK, "left_semi").select(*rows.columns)


def land_exports(spark: SparkSession, files: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Land exported files under ``root`` and report on each of them.

    Sessions replace their stored rows in ``laps``, ``results`` and ``weather``.  A
    new folder in ``runs`` holds what else came of this run: ``manifest`` (stitched
    from all readable manifest files), ``bad_records`` with their path, the
    ``unreadable`` files, and the report.  ``listed_rows`` is the row count that
    ``manifest`` gives for a file at last.
    """
    run = new_attempt(os.path.join(root, "runs"))
    place = lambda name: os.path.join(run, name)
    parse_files(files).write.partitionBy("kind").parquet(place("parsed"))
    parsed = spark.read.schema(PARSED).parquet(place("parsed"))
    for table, (_, schema) in LANDED_TABLES.items():
        replace_sessions(spark, session_rows(parsed, table), os.path.join(root, table), schema)
    stitched_manifest(parsed).write.parquet(place("manifest"))
    parsed.where("kind = 'bad'").select("series_id", "path", "table", "line", "record").write.parquet(place("bad_records"))
    parsed.where("kind = 'unreadable'").select("series_id", "path", "table", "missing").write.parquet(place("unreadable"))
    listed = scan_manifest(manifest).groupBy("series_id", "path").agg(
        F.max_by("rows", F.struct("ingested_at", "rows")).alias("listed_rows"))
    report = parsed.where("kind IN ('readable', 'unreadable')").join(listed, ["series_id", "path"], "left")
    report.select("series_id", "path", "table", (F.col("kind") == "readable").alias("readable"), "n_rows", "n_bad", "missing",
                  "listed_rows").write.parquet(place("report"))
    return spark.read.parquet(place("report"))
