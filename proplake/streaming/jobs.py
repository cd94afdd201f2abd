"""Structured Streaming jobs over captures and listing lines arriving as files.

Each job is a grouped aggregation over a file stream.  Spark keeps the state of
every key in its state store and recovers it from the checkpoint, so a batch
touches the keys that it brings and no others.  What changes is written to a
log, one part per batch: a replayed batch writes its part again, and a restart
goes on where the stream stopped.  All aggregates are associative (``min`` per
key), so the result never depends on arrival order and equals that of the batch
job over the whole table.

The newest row per key of the log is what the stream knows.  State grows with
the number of keys; for many millions, set Spark's
``spark.sql.streaming.stateStore.providerClass`` to its RocksDB provider, which
keeps them on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proplake import schema
from proplake.operators import attempts, discovery, listing_files
from proplake.plans.both_sites import attempts_with_pages
from proplake.plans.site_a import LISTING_OUT, routed, split_routed
from proplake.sources import sinks


#: A batch takes waiting files up to this size.  Each batch opens and commits the state of all partitions, so their
#: number must follow the amount of data, not the number of files that it comes in.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the table's Parquet files (file or folder), in batches
    of ``BATCH_BYTES``, or of so many files if a number is given."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema.TABLES[name]).option(*limit).parquet(os.path.join(tables, name + "*"))


def log_changes(grouped: DataFrame, base: str, shape=lambda batch: batch) -> DataFrame:
    """Run a streaming aggregation over all files that have arrived, and append
    the rows of the keys that changed to the log under ``base``, after
    ``shape``.  Returns the log with the ``batch`` of each row."""
    log = os.path.join(base, "changes")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = grouped.writeStream.outputMode("update").foreachBatch(on_batch)
    writer.option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    spark = grouped.sparkSession
    kind = shape(spark.createDataFrame([], grouped.schema)).schema.add("batch", T.LongType())
    if not sinks.exists(spark, log):
        return spark.createDataFrame([], kind)
    return spark.read.schema(kind).parquet(log)


def newest(log: DataFrame, *keys: str) -> DataFrame:
    """The last row of each key in a log of changes."""
    columns = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("_row")).select(*keys, "_row.*")


# ---- fetch outcomes ------------------------------------------------------------

def stream_fetch_outcomes(spark: SparkSession, tables: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each URL's fetch outcome up to date as attempt rows stream in."""
    base = sinks.job_dir(spark, "stream_fetch_outcomes", out_dir)
    arriving = attempts.classified(stream_table(spark, tables, "detail_fetches", max_files_per_trigger)).drop("html")
    log = log_changes(attempts.attempt_slots(arriving), base, attempts.outcomes_from_slots)
    return newest(log, "source", "url").drop("seq", "batch")


# ---- discovered URLs -------------------------------------------------------------

def stream_discovered_urls(spark: SparkSession, tables: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """In-scope site-A URLs with the first time a page showed them and the
    number of distinct pages showing them."""
    base = sinks.job_dir(spark, "stream_discovered_urls", out_dir)
    arriving = stream_table(spark, tables, "search_fetches", max_files_per_trigger)
    # Copies of a page count once below, so their ids need no state of their own.
    pages = discovery.kept_links(arriving.filter((F.col("source") == "a") & F.col("html").isNotNull()), "contains")
    shown = discovery.drop_banned_links(discovery.explode_links(pages, keep=("capture_id", "fetched_at")))
    log = log_changes(shown.groupBy("url", "capture_id").agg(F.min("fetched_at").alias("fetched_at")), base)
    return log.groupBy("url").agg(F.min("fetched_at").alias("first_seen_at"), F.countDistinct("capture_id").alias("n_pages"))


# ---- listing-file deduplication ------------------------------------------------------

def stream_dedup_listing_lines(spark: SparkSession, tables: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None, file: str = listing_files.FILE_A) -> DataFrame:
    """Deduplicate the site-A listing file continuously: of each key group its
    lowest line; late lower line_ids replace it.  Lines that are not JSON
    objects are appended to ``bad_lines``."""
    base = sinks.job_dir(spark, "stream_dedup_listing_lines", out_dir)
    lines = stream_table(spark, tables, "listing_lines", max_files_per_trigger).filter(F.col("file") == file)
    bad = listing_files.parse_lines(lines).filter(~F.col("valid")).select("line_id", "file", "line").writeStream.format("parquet")
    bad.option("checkpointLocation", os.path.join(base, "bad_lines_checkpoint")).trigger(availableNow=True).start(
        os.path.join(base, "bad_lines")).awaitTermination()

    numbers = listing_files.listing_numbers(lines, file)
    keys = listing_files.dedup_keys(*map(F.col, ("latitude", "longitude", "living_area_m2", "total_area_m2", "price")))
    first = F.min(F.struct(*listing_files.DEDUP_COLUMNS)).alias("row")
    log = log_changes(numbers.groupBy(*keys).agg(first), base)
    return log.groupBy("_k_lat", "_k_lon", "_k_area", "_k_price").agg(F.min("row").alias("row")).select("row.*")


# ---- incremental ingest ------------------------------------------------------------

def incremental_ingest(spark: SparkSession, tables: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest detail captures of both sites as they arrive: source, url, state
    ('listed' or 'rejected') and reason of every resolved URL.

    The state of a URL is its attempts with the fields of their pages.  Each
    batch logs the new route of the URLs that it brings: a listing, a reject,
    or pending, when it reopens one.  After the last batch the tables
    ``listings`` and ``rejects`` are written from the newest routes, so a URL's
    new row replaces its old one."""
    base = sinks.job_dir(spark, "incremental_ingest", out_dir)
    rows = attempts_with_pages(stream_table(spark, tables, "detail_fetches", max_files_per_trigger))
    log = log_changes(attempts.attempt_slots(rows, "page"), base, routed)
    routes = sinks.written(newest(log, "source", "url").filter(F.col("outcome") != "pending"), os.path.join(base, "routes"))
    parts = {s: split_routed(routes.filter(F.col("source") == s), s) for s in "ab"}
    listings = [listings.select(F.lit(s).alias("source"), *LISTING_OUT) for s, (listings, _) in parts.items()]
    listings[0].union(listings[1]).write.mode("overwrite").parquet(os.path.join(base, "listings"))
    parts["a"][1].union(parts["b"][1]).write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    state = F.when(F.col("reason").isNull(), "listed").otherwise("rejected")
    return routes.select("source", "url", state.alias("state"), "reason")
