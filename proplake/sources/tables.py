"""Readers for the capture store and the scrapers' log tables.

Every reader takes the folder that holds the tables and reads one Parquet
dataset per table with its declared schema (no inference), so filters and
column pruning reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake import schema


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the five input tables with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(folder, name))


def page_bodies(captures: DataFrame, source: str | None = None) -> DataFrame:
    """Fetched detail pages: status 200 with a body, optionally for one site."""
    out = captures.filter((F.col("status") == 200) & F.col("html").isNotNull())
    if source is not None:
        out = out.filter(F.col("source") == source)
    return out


def fetch_fault() -> Column:
    """The first rule that a fetch row breaks, NULL for a sound one.

    Exactly one of status and error is NULL, html is NULL exactly when status
    is, attempt is at least 1 and source is 'a' or 'b'."""
    return (
        F.when(F.col("status").isNull() == F.col("error").isNull(), F.lit("status_error_both_or_neither"))
        .when(F.col("html").isNull() != F.col("status").isNull(), F.lit("html_status_mismatch"))
        .when(F.col("attempt").isNull() | (F.col("attempt") < 1), F.lit("bad_attempt"))
        .when(~F.coalesce(F.col("source").isin("a", "b"), F.lit(False)), F.lit("bad_source"))
    )


def faulty_fetches(raw: DataFrame) -> DataFrame:
    """The fetch rows that break a rule, with the ``reason``."""
    return raw.withColumn("reason", fetch_fault()).filter(F.col("reason").isNotNull())


def repeated_captures(raw: DataFrame) -> DataFrame:
    """capture_id and ``first``, the place of the copy that counts, of each
    sound capture that was delivered more than once.  Only ids and places in
    the files are shuffled."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    slim = raw.filter(fetch_fault().isNull()).select("capture_id", place.alias("place"))
    return slim.groupBy("capture_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def sound_captures(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """The sound fetch rows, one for each capture_id.  ``repeated`` is what
    ``repeated_captures`` found, best read from a written table: its size is
    then known, and while it is small, no page is shuffled."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    sound = raw.filter(fetch_fault().isNull()).select("*", place.alias("place"))
    return sound.join(repeated, "capture_id", "left").filter("first is null or first = place").select(raw.columns)
