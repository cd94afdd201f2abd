"""Writers for the listing store, the scrapers' logs and exports.

A job that is given no output folder writes to a new one of its own for each
run, under the folder that ``spark.checkpoint.dir`` names.  So runs never mix,
and what one returned stays readable.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.operators.listing_files import csv_cells, listing_json_line
from proplake.schema import LISTING_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def output_root(spark: SparkSession) -> str:
    """A folder that every machine can read: the one ``spark.checkpoint.dir``
    names.  Only a session on a single machine may leave the setting out."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("name an output folder, or set spark.checkpoint.dir to one that all machines share")
            folder = "/tmp/checkpoints"
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    return out_dir or f"{output_root(spark)}/proplake/{job}/{uuid.uuid4()}"


def written(frame: DataFrame, folder: str) -> DataFrame:
    """The rows of ``frame``, written to a new folder within ``folder`` and read from there."""
    path = f"{folder}/{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


STORE = "property_url string, line string, file string, batch string"
COMMITTED = "file string, batch string, content string, lines bigint"


def _fingerprint(lines: DataFrame) -> str:
    """A name for a set of lines, whatever their order."""
    n, total, mixed = lines.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("property_url", "line").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("line", "property_url"))
    ).first()
    return f"{n}-{int(total or 0) % 2**64:016x}-{(mixed or 0) % 2**64:016x}"


def committed_batches(spark: SparkSession, folder: str, file: str) -> DataFrame:
    """(file, batch, content, lines) of the batches appended to ``file`` in the
    listing store, one row each; ``content`` is a fingerprint of what was handed in."""
    log = f"{folder}_committed"
    if not exists(spark, log):
        return spark.createDataFrame([], COMMITTED)
    return spark.read.schema(COMMITTED).parquet(log).filter(F.col("file") == file)


def stored_lines(spark: SparkSession, folder: str, file: str) -> DataFrame:
    """(property_url, file, line) of the committed batches of ``file``."""
    committed = committed_batches(spark, folder, file)
    if not exists(spark, folder):
        return spark.createDataFrame([], "property_url string, file string, line string")
    lines = spark.read.schema(STORE).option("basePath", folder).parquet(folder).filter(F.col("file") == file)
    return lines.join(F.broadcast(committed), ["file", "batch"], "left_semi").select("property_url", "file", "line")


def append_listing_lines(spark: SparkSession, listings: DataFrame, folder: str, file: str, url_log: str) -> DataFrame:
    """Append listings as JSON lines (every key, nulls kept) to ``file`` in the
    listing store at ``folder``, and their URLs to the completed-URL log at
    ``url_log``.  Returns all lines of ``file``.

    A batch goes to a part of its own and counts once it is in the log of
    committed batches; what a job left that was cut short never does.  A batch
    that the log holds is recognised by its content, without a look at the
    stored lines.  URLs that an earlier batch brought are not stored twice."""
    batch = listings.select("property_url", listing_json_line().alias("line")).dropDuplicates(["property_url"])
    batch = written(batch, f"{folder}_batches")
    content = _fingerprint(batch)
    committed = committed_batches(spark, folder, file)
    if committed.filter(F.col("content") == content).isEmpty():
        if not committed.isEmpty():
            batch = batch.join(stored_lines(spark, folder, file), "property_url", "left_anti")
        name = str(uuid.uuid4())
        part = f"{folder}/file={file}/batch={name}"
        batch.write.parquet(part)
        new = spark.read.schema("property_url string").parquet(part)
        append_text_log(spark, new.select(F.col("property_url").alias("value")), url_log)
        new.agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(file).alias("file"), F.lit(name).alias("batch"), F.lit(content).alias("content"), "lines"
        ).write.mode("append").parquet(f"{folder}_committed")
    return stored_lines(spark, folder, file)


def append_text_log(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Append one text line per row (column ``value``) to a log folder."""
    lines.select(F.col("value").cast("string")).write.mode("append").text(folder)


def export_csv(listings: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the listings as CSV: header, 34 columns in
    schema order, NULL as an empty field, plain decimals.  The typed rows are
    written first: typing and formatting together outgrow one compiled method."""
    typed = written(listings.select(*LISTING_COLUMNS), f"{folder}_typed")
    csv_cells(typed).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv_strings(spark: SparkSession, folder: str) -> DataFrame:
    """An exported CSV dataset, every column as text.  An empty field is NULL, a quoted empty one an empty string."""
    options = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}  # whatever stands for NULL can't stand for an empty string, too
    return spark.read.options(**options).csv(folder)
