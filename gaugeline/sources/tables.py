"""Batch sources: the Parquet tables the jobs read, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Table ``name`` as a file-stream source pattern.

    A file stream reads a folder or a glob; the one-alternative glob
    ``{<name>.parquet}`` matches the table whether it is a file or a folder.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def nan_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN by NULL so that every missing value is a SQL null."""
    return df.withColumns({
        c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c))
        for c in columns})


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with NaN values turned into nulls."""
    return nan_to_null(read_table(spark, root, "readings"), "value")
