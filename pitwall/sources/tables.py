"""Reading the raw tables of a data folder under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Parquet timestamps written without a zone load as TIMESTAMP_NTZ or TIMESTAMP
    # depending on the writer; both carry the same wall-clock values.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, stamps) and isinstance(declared, stamps):
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _same_type(found.elementType, declared.elementType)
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and _same_type(got[f.name], f.dataType) for f in declared.fields)
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is absent or differently typed."""
    got = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in got]
    wrong = [
        f"{f.name} ({got[f.name].simpleString()} instead of {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in got and not _same_type(got[f.name], f.dataType)
    ]
    if missing or wrong:
        raise SchemaMismatch(f"{what}: missing {missing or 'none'}; mistyped {wrong or 'none'}")


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    The file footer is checked against the declaration first (a metadata-only
    read), then the data is scanned under the declared schema, so projections and
    filters downstream still reach the Parquet reader.
    """
    declared = TABLES[name]
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def scan_session_tables(spark: SparkSession, data_dir: str, name: str = "lap_times") -> DataFrame:
    """Raw session rows exactly as stored, under the declared schema (no trimming or parsing)."""
    return read_table(spark, data_dir, name, check=True)


def read_flat_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A flat table such as a stored training table or a qualifying sheet.

    Parquet keeps its stored types; CSV is read with a header and inferred types.
    """
    if fmt == "csv":
        return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    return spark.read.format(fmt).load(path)
