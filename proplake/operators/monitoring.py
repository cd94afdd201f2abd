"""Crawl monitoring and audits over the capture store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proplake import lookups
from proplake.functions.urls import canonical_url


def fetch_class(status, html, min_body: int = lookups.MIN_BODY_CHARS, throttle=lookups.THROTTLE_STATUSES):
    return (
        F.when(status.isNull(), F.lit("errors"))
        .when((status == 200) & (F.length(html) >= min_body), F.lit("ok"))
        .when(status.isin(list(throttle)), F.lit("throttled"))
        .when(status == 404, F.lit("not_found"))
        .otherwise(F.lit("other"))
    )


HEALTH_CLASSES = ("ok", "throttled", "not_found", "errors", "other")


def classify_fetches(captures: DataFrame) -> DataFrame:
    """source, capture_id, fetched_at, cls -- slim rows, html dropped early."""
    return captures.select(
        "source", "capture_id", "fetched_at",
        fetch_class(F.col("status"), F.col("html")).alias("cls"),
    )


def fetch_health_hourly(classified: DataFrame) -> DataFrame:
    """Per source and UTC hour: counts per fetch class and their total."""
    w = F.window("fetched_at", "1 hour")
    agg = classified.groupBy("source", w.alias("w")).agg(
        *[F.count_if(F.col("cls") == c).alias(c) for c in HEALTH_CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select("source", F.col("w.start").alias("window_start"), *HEALTH_CLASSES, "total")


def most_retried_urls(captures: DataFrame, k: int = 20) -> DataFrame:
    """Top-k URLs by fetch rows (copies collapsed), then url ascending."""
    slim = captures.select("capture_id", "source", "url", "status", "attempt").dropDuplicates(["capture_id"])
    per_url = slim.groupBy("source", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status").isin(list(lookups.THROTTLE_STATUSES))).alias("throttled"),
        F.max("attempt").alias("max_attempt"),
    )
    top = per_url.orderBy(F.col("fetches").desc(), F.col("url").asc(), F.col("source").asc()).limit(k)
    w = Window.orderBy(F.col("fetches").desc(), F.col("url").asc(), F.col("source").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "source", "url", "fetches",
                      "throttled", "max_attempt")


def heavy_urls(captures: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs holding at least ``share`` of all fetch rows (copies included).

    One pass: a map-side-combined count per URL; the total is a scalar
    subquery over that (much smaller) aggregate, not a second scan."""
    per_url = captures.groupBy("url").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_url.select(F.sum("est_rows")).scalar()
    return per_url.filter(F.col("est_rows") >= F.lit(share) * total)


def page_size_quantiles(captures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of page length (code points) per source and status."""
    slim = (
        captures.filter(F.col("html").isNotNull())
        .select("capture_id", "source", "status", F.length("html").alias("n_chars"))
        .dropDuplicates(["capture_id"])
    )
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy)
    return slim.groupBy("source", "status").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source", "status", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def distinct_urls_per_crawl(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per crawl and source: HyperLogLog++ estimate of distinct link URLs and
    the exact number of captured pages.  ``pages`` has one row per capture
    with its ``links`` array."""
    occ = pages.select("crawl_id", "source", "capture_id", F.explode_outer("links").alias("url"))
    return occ.groupBy("crawl_id", "source").agg(
        F.approx_count_distinct("url", rsd).alias("approx_urls"),
        F.countDistinct("capture_id").alias("pages"),
    )


def crawl_listing_presence(occurrences: DataFrame, crawl_times: DataFrame) -> DataFrame:
    """Per in-scope URL: number of crawls showing it and the first and last
    crawl times among them."""
    per = occurrences.select("url", "crawl_id").distinct().join(crawl_times, "crawl_id")
    return per.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_crawls"),
        F.min("crawl_at").alias("first_crawl_at"),
        F.max("crawl_at").alias("last_crawl_at"),
    )


def query_page_cap_hits(placed_a: DataFrame, kept: DataFrame, grid_a: DataFrame,
                        last_allowed_page: int = lookups.MAX_PAGES_A) -> DataFrame:
    """Per crawl and site-A query with a captured page: kept pages, last kept
    page, and whether the last allowed page was still kept."""
    queries = placed_a.select("crawl_id", "query_ord").distinct()
    k = kept.groupBy("crawl_id", "query_ord").agg(
        F.count(F.lit(1)).alias("kept_pages"),
        F.max("page_num").alias("last_page"),
        F.max(F.col("page_num") == last_allowed_page).alias("saturated"),
    )
    facets = grid_a.select("query_ord", "province", "min_price").distinct()
    return (
        queries.join(k, ["crawl_id", "query_ord"], "left")
        .join(F.broadcast(facets), "query_ord", "left")
        .select(
            "crawl_id", "query_ord", "province", "min_price",
            F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
            "last_page",
            F.coalesce("saturated", F.lit(False)).alias("saturated"),
        )
    )


def locale_variant_listings(urls: DataFrame) -> DataFrame:
    """Listing keys reached through more than one distinct URL.  A key has at
    most one URL per locale spelling, so the collected lists stay small."""
    keyed = urls.select("url").distinct().withColumn("property_id", canonical_url(F.col("url")))
    return (
        keyed.groupBy("property_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_variants"), F.array_sort(F.collect_list("url")).alias("urls"))
        .filter(F.col("n_variants") >= 2)
    )


# The same results stated as DuckDB SQL over the input tables, for tests.
MOST_RETRIED_URLS_SQL = """
WITH d AS (SELECT DISTINCT ON (capture_id) * FROM detail_fetches ORDER BY capture_id),
per AS (
  SELECT source, url, count(*) AS fetches,
         count(*) FILTER (WHERE status IN (429, 503)) AS throttled, max(attempt) AS max_attempt
  FROM d GROUP BY source, url
)
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, url, source) AS INTEGER) AS rank,
       source, url, fetches, throttled, max_attempt
FROM per
QUALIFY rank <= 20
"""

CANONICAL_URLS_SQL = """
SELECT DISTINCT url, replace(replace(url, '/fr/', '/en/'), '/nl/', '/en/') AS property_id
FROM detail_fetches WHERE source = 'a'
"""
