"""One function per named job.

Each job takes ``(spark, tables)`` -- the folder that holds the input tables --
plus keyword options with defaults, and returns a DataFrame.  Jobs whose work
includes writing (listing files, logs, exports, URL lists) write under
``out_dir`` (default: a folder under the session's checkpoint directory) and
return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proplake import lookups
from proplake.functions.geo import with_nearest_city
from proplake.functions.geo import province as _province
from proplake.functions.geo import region as _region
from proplake.functions.markup import markup
from proplake.functions.urls import canonical_url as _canonical_url
from proplake.functions.urls import path_fields
from proplake.operators import attempts, attributes, discovery, jsonld, listing_files, logs, market, monitoring, pricing
from proplake.operators import text_fields as tf
from proplake.plans.both_sites import attempts_with_pages
from proplake.plans.site_a import LISTING_OUT, route_site_a, routed, split_routed
from proplake.plans.site_b import route_site_b
from proplake.schema import LISTING_COLUMNS
from proplake.sources import sinks
from proplake.sources.tables import faulty_fetches, fetch_fault, page_bodies, read_table, repeated_captures, sound_captures


# ---- discovery ---------------------------------------------------------------

def extract_links(spark: SparkSession, tables: str, mode: str | None = None) -> DataFrame:
    return discovery.extract_links(read_table(spark, tables, "search_fetches"), mode)


def drop_banned_links(spark: SparkSession, tables: str) -> DataFrame:
    search = read_table(spark, tables, "search_fetches").filter(F.col("source") == "a")
    return discovery.drop_banned_links(discovery.extract_links(search, "contains"))


def distinct_urls(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.distinct_urls(drop_banned_links(spark, tables))


def _placed(spark, tables, source=None):
    search = read_table(spark, tables, "search_fetches")
    if source is not None:
        search = search.filter(F.col("source") == source)
    pages = discovery.page_links(search)
    return discovery.grid_pages(pages, discovery.search_grid_banded(spark), discovery.search_grid_paged(spark))


def discovery_progress(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.discovery_progress(_placed(spark, tables)).select(
        "crawl_id", "source", "query_ord", "page_num", "failed", "n_links", "n_new", "running_total")


def pagination_cutoff(spark: SparkSession, tables: str, mode: str = "no_links") -> DataFrame:
    return discovery.pagination_cutoff(_placed(spark, tables, "a"), mode).select(
        "capture_id", "crawl_id", "query_ord", "page_num")


def _b_occurrences(spark, tables):
    search = read_table(spark, tables, "search_fetches").filter(
        (F.col("source") == "b") & F.col("html").isNotNull())
    pages = discovery.page_links(search, "prefix")
    m = F.regexp_extract(F.col("url"), r"/search/for-sale/(house|apartment)(\?page=([0-9]+))?$", 0)
    t = F.regexp_extract(F.col("url"), r"/search/for-sale/(house|apartment)(\?page=([0-9]+))?$", 1)
    p = F.regexp_extract(F.col("url"), r"/search/for-sale/(house|apartment)(\?page=([0-9]+))?$", 3)
    order = {name: i for i, name in enumerate(lookups.TYPES_B)}
    qo = F.when(t == "house", F.lit(order["house"])).when(t == "apartment", F.lit(order["apartment"]))
    pages = pages.filter(m != "").withColumn("query_ord", qo.cast("int")).withColumn(
        "page_num", F.when(p == "", F.lit(1)).otherwise(p.try_cast("int")))
    return discovery.explode_links(pages, keep=("capture_id", "crawl_id", "query_ord", "page_num"))


def first_seen_urls(spark: SparkSession, tables: str) -> DataFrame:
    return discovery.first_seen_urls(_b_occurrences(spark, tables))


def cap_urls_exact(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    ranked = discovery.rank_first_seen(first_seen_urls(spark, tables))
    return ranked.filter(F.col("rank") <= n).select("crawl_id", "url", "rank")


def cap_urls_by_page(spark: SparkSession, tables: str, target: int = lookups.TARGET_B) -> DataFrame:
    progress = discovery.discovery_progress(_placed(spark, tables, "b"))
    return discovery.cap_pages_by_target(progress, target).select("crawl_id", "query_ord", "page_num")


def _discover_a(spark, tables):
    placed = _placed(spark, tables, "a")
    kept = discovery.pagination_cutoff(placed, "no_links")
    occ = discovery.explode_links(kept, keep=("capture_id", "crawl_id", "fetched_at"))
    return discovery.drop_banned_links(occ)


def discover_listing_urls_a(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Distinct in-scope site-A URLs; the list is written as CSV with header 'url'."""
    urls = _discover_a(spark, tables).select("url").distinct()
    folder = os.path.join(sinks.job_dir(spark, "discover_listing_urls_a", out_dir), "urls")
    urls.write.mode("overwrite").options(**sinks.CSV_OPTIONS).csv(folder)
    return sinks.read_csv_strings(spark, folder).select("url")


def _discover_b(spark, tables, target=lookups.TARGET_B):
    placed = _placed(spark, tables, "b")
    progress = discovery.discovery_progress(placed)
    kept = discovery.cap_pages_by_target(progress, target).select("crawl_id", "source", "query_ord", "page_num")
    pages = placed.join(kept, ["crawl_id", "source", "query_ord", "page_num"], "left_semi")
    occ = discovery.explode_links(
        discovery.page_link_counts(pages), keep=("crawl_id", "query_ord", "page_num", "capture_id"))
    first = discovery.first_seen_urls(occ)
    return discovery.rank_first_seen(first, order_within_page=("pos",)).select("crawl_id", "url", "rank")


def discover_listing_urls_b(spark: SparkSession, tables: str, out_dir: str | None = None,
                            target: int = lookups.TARGET_B) -> DataFrame:
    """Per crawl, the ranked, target-capped URL list; written as CSV per crawl
    with header 'url', overwriting."""
    base = sinks.job_dir(spark, "discover_listing_urls_b", out_dir)
    ranked = sinks.written(_discover_b(spark, tables, target), os.path.join(base, "ranked"))
    folder = os.path.join(base, "urls")
    ranked.repartition("crawl_id").sortWithinPartitions("crawl_id", "rank").select("crawl_id", "url") \
        .write.mode("overwrite").partitionBy("crawl_id").options(**sinks.CSV_OPTIONS).csv(folder)
    return ranked


def crawl_listing_presence(spark: SparkSession, tables: str) -> DataFrame:
    occ = _discover_a(spark, tables)
    crawl_times = read_table(spark, tables, "search_fetches").groupBy("crawl_id").agg(
        F.min("fetched_at").alias("crawl_at"))
    return monitoring.crawl_listing_presence(occ, crawl_times)


def query_page_cap_hits(spark: SparkSession, tables: str) -> DataFrame:
    placed = _placed(spark, tables, "a")
    kept = discovery.pagination_cutoff(placed, "no_links")
    return monitoring.query_page_cap_hits(placed, kept, discovery.search_grid_banded(spark))


def approx_distinct_urls_per_crawl(spark: SparkSession, tables: str) -> DataFrame:
    pages = discovery.page_links(read_table(spark, tables, "search_fetches"))
    return monitoring.distinct_urls_per_crawl(pages)


# ---- detail pages: structure ------------------------------------------------------

def _bodies(spark, tables, source=None):
    return page_bodies(read_table(spark, tables, "detail_fetches"), source)


def canonicalize_urls(spark: SparkSession, tables: str) -> DataFrame:
    urls = read_table(spark, tables, "detail_fetches").filter(F.col("source") == "a").select("url").distinct()
    return urls.select("url", _canonical_url(F.col("url")).alias("property_id"))


def url_path_fields(spark: SparkSession, tables: str) -> DataFrame:
    urls = read_table(spark, tables, "detail_fetches").filter(F.col("source") == "a").select("url").distinct()
    return urls.select("url", path_fields(F.col("url")).alias("f")).select("url", "f.*")


def locale_variant_listings(spark: SparkSession, tables: str) -> DataFrame:
    urls = read_table(spark, tables, "detail_fetches").filter(F.col("source") == "a")
    return monitoring.locale_variant_listings(urls)


def jsonld_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return jsonld.jsonld_blocks(_bodies(spark, tables, "a"))


def jsonld_listing_core(spark: SparkSession, tables: str, location_from: str | None = None) -> DataFrame:
    return jsonld.jsonld_listing_core(_bodies(spark, tables, "a"), location_from)


def jsonld_location(spark: SparkSession, tables: str) -> DataFrame:
    return jsonld.jsonld_location(_bodies(spark, tables, "a"))


def decode_entities(spark: SparkSession, tables: str) -> DataFrame:
    core = jsonld_listing_core(spark, tables).filter(F.col("address").isNotNull())
    return core.select("capture_id", tf.decode_entities(F.col("address")).alias("address_decoded"))


def detail_rows(spark: SparkSession, tables: str) -> DataFrame:
    return attributes.detail_rows(_bodies(spark, tables, "a"))


def sibling_labels(spark: SparkSession, tables: str) -> DataFrame:
    return attributes.sibling_labels(_bodies(spark, tables, "b"))


def map_labels(spark: SparkSession, tables: str) -> DataFrame:
    return attributes.map_labels(detail_rows(spark, tables), sibling_labels(spark, tables),
                                 attributes.label_dictionary(spark))


def type_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return attributes.type_attributes(map_labels(spark, tables))


def pivot_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return attributes.pivot_attributes(type_attributes(spark, tables))


def page_text_fields(spark: SparkSession, tables: str) -> DataFrame:
    return tf.page_text_fields(_bodies(spark, tables))


def _b_text(spark, tables):
    return tf.text_fields(_bodies(spark, tables, "b"))


def extract_price(spark: SparkSession, tables: str) -> DataFrame:
    return _b_text(spark, tables).select("capture_id", tf.price_from_text(F.col("page_text")).alias("price"))


def split_location(spark: SparkSession, tables: str) -> DataFrame:
    t = _b_text(spark, tables).filter(F.col("location").isNotNull())
    return t.select("capture_id", tf.location_parts(F.col("location")).alias("p")).select("capture_id", "p.*")


def extract_epc_b(spark: SparkSession, tables: str) -> DataFrame:
    return _b_text(spark, tables).select("capture_id", tf.epc_b(F.col("page_text")).alias("epc_score"))


def classify_type(spark: SparkSession, tables: str) -> DataFrame:
    return _b_text(spark, tables).select("capture_id", tf.classify_type(F.col("h1")).alias("property_type"))


def extract_epc_a(spark: SparkSession, tables: str) -> DataFrame:
    parsed = _bodies(spark, tables, "a").withColumn("_m", markup(F.col("html"), ["ld_json", "text"]))
    pages = parsed.select(
        "capture_id", F.col("_m.meta_description").alias("meta_description"),
        jsonld.last_block_per_type(F.col("_m.ld_json")).alias("blocks")).dropDuplicates(["capture_id"])
    return jsonld.with_core_fields(pages).filter(F.col("c.property_type").isNotNull()).select(
        "capture_id", tf.epc_a(F.col("meta_description"), F.col("c.description")).alias("epc_score"))


def postal_code_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    bodies = _bodies(spark, tables, "b")
    parsed = bodies.withColumn("_m", markup(F.col("html"), ["text"])).select(
        "capture_id", "url", F.col("_m.location").alias("location")).dropDuplicates(["capture_id"])
    loc = parsed.filter(F.col("location").isNotNull()).select(
        "capture_id", "url", tf.url_postal_b(F.col("url")).alias("url_postal"),
        tf.location_parts(F.col("location")).alias("p"))
    return loc.filter(
        F.col("url_postal").isNotNull()
        & (F.col("p.postal_code").isNull() | (F.col("p.postal_code") != F.col("url_postal")))
    ).select("capture_id", "url", "url_postal", F.col("p.postal_code").alias("postal_code"),
             F.col("p.address").alias("address"))


# ---- attempts, listings and rejects ---------------------------------------------

def resolve_fetch_attempts(spark: SparkSession, tables: str) -> DataFrame:
    return attempts.resolve_fetch_attempts(read_table(spark, tables, "detail_fetches")).drop("seq")


def scan_detail_fetches(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Sound captures, each once; faulty rows are written to a quarantine
    table with their reason."""
    raw = read_table(spark, tables, "detail_fetches")
    base = sinks.job_dir(spark, "scan_detail_fetches", out_dir)
    faulty_fetches(raw).write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return sound_captures(raw, sinks.written(repeated_captures(raw), os.path.join(base, "repeated")))


def quarantined_detail_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """The rows of both fetch stores whose fields contradict each other, with
    the first rule that each breaks; copies count once."""
    out = None
    for store in ("detail_fetches", "fetch_deliveries"):
        raw = read_table(spark, tables, store)
        bad = faulty_fetches(raw).dropDuplicates(["capture_id"]).select(F.lit(store).alias("store"), *raw.columns, "reason")
        out = bad if out is None else out.unionByName(bad)
    return out


def _routed(spark, tables, source):
    captures = read_table(spark, tables, "detail_fetches").filter(F.col("source") == source)
    return route_site_a(captures) if source == "a" else route_site_b(captures)


def _write_routed(spark, routed, job, out_dir):
    """Write the routed frame once (the markup pass runs once) and read it back."""
    return sinks.written(routed, os.path.join(sinks.job_dir(spark, job, out_dir), "routed"))


def _listings_job(spark, tables, source, job, out_dir):
    routed = _write_routed(spark, _routed(spark, tables, source), job, out_dir)
    listings, rejects = split_routed(routed, source)
    base = sinks.job_dir(spark, job, out_dir)
    listings.write.mode("overwrite").parquet(os.path.join(base, "listings"))
    rejects.write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return spark.read.parquet(os.path.join(base, "listings")).select(*LISTING_OUT)


def listings_structured(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    return _listings_job(spark, tables, "a", "listings_structured", out_dir)


def listings_from_text(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    return _listings_job(spark, tables, "b", "listings_from_text", out_dir)


def route_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return _routed(spark, tables, "a").select("url", "reason")


def reject_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    out = None
    for source in ("a", "b"):
        routed = _routed(spark, tables, source).select("reason")
        agg = routed.groupBy("reason").agg(F.count(F.lit(1)).alias("rejects"))
        with_total = agg.withColumn("_resolved", F.sum("rejects").over(Window.partitionBy()))
        part = with_total.filter(F.col("reason").isNotNull()).select(
            F.lit(source).alias("source"), "reason", "rejects",
            (F.col("rejects") / F.col("_resolved")).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


def recover_listings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Listings that the main crawl failed to get, from pages that further
    machines delivered: source and the listing columns.

    Of each URL that the main crawl holds no accepted page of, the earliest
    acceptable delivery counts.  Its listing is appended to the site's listing
    file and its URL logged as completed; faulty deliveries and rejects are
    written aside with their reason."""
    base = sinks.job_dir(spark, "recover_listings", out_dir)
    deliveries = read_table(spark, tables, "fetch_deliveries")
    faulty_fetches(deliveries).write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    sound = deliveries.filter(fetch_fault().isNull() & (F.col("attempt") <= lookups.MAX_ATTEMPTS))
    # Which attempt brought the page makes no difference here, so all count as the first.
    pages = attempts_with_pages(sound).filter("cls = 'ok'").withColumn("attempt", F.lit(1))
    routes = routed(attempts.attempt_slots(pages, "page", 1), 1)
    got = attempts.resolve_fetch_attempts(read_table(spark, tables, "detail_fetches")).filter("outcome = 'ok'")
    routes = sinks.written(routes.join(got.select("source", "url"), ["source", "url"], "left_anti"), os.path.join(base, "routed"))
    out = None
    for source, file in (("a", listing_files.FILE_A), ("b", listing_files.FILE_B)):
        listings, rejects = split_routed(routes.filter(F.col("source") == source), source)
        sinks.append_listing_lines(spark, listings, os.path.join(base, "listings"), file, os.path.join(base, f"fetched_urls_{source}.csv"))
        rejects.write.mode("overwrite").parquet(os.path.join(base, "rejects", f"site_{source}"))
        part = listings.select(F.lit(source).alias("source"), *LISTING_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


# ---- listing files --------------------------------------------------------------

def _lines(spark, tables):
    return read_table(spark, tables, "listing_lines")


def scan_listing_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Typed listing rows; lines that are not JSON objects are written aside."""
    base = sinks.job_dir(spark, "scan_listing_lines", out_dir)
    good, bad = listing_files.split_lines(
        sinks.written(listing_files.typed_lines(_lines(spark, tables)), os.path.join(base, "typed")))
    bad.write.mode("overwrite").parquet(os.path.join(base, "bad_lines"))
    return good


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    return listing_files.conform_schema(_lines(spark, tables))


def listing_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    return listing_files.listing_field_profile(_lines(spark, tables))


def _typed_lines(spark, tables):
    return listing_files.scan_listing_lines(_lines(spark, tables))[0]


def postal_region(spark: SparkSession, tables: str) -> DataFrame:
    pcs = _typed_lines(spark, tables).select("postal_code").filter(F.col("postal_code").isNotNull()).distinct()
    return pcs.select("postal_code", _region(F.col("postal_code")).alias("region"))


def postal_province(spark: SparkSession, tables: str) -> DataFrame:
    pcs = _typed_lines(spark, tables).select("postal_code").filter(F.col("postal_code").isNotNull()).distinct()
    return pcs.select("postal_code", _province(F.col("postal_code")).alias("province"))


def nearest_city(spark: SparkSession, tables: str) -> DataFrame:
    pts = _typed_lines(spark, tables).select("latitude", "longitude").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    return with_nearest_city(pts, "latitude", "longitude", "n").select("latitude", "longitude", "n.*")


def dedup_export_listings(spark: SparkSession, tables: str, out_dir: str | None = None,
                          file: str = listing_files.FILE_A) -> DataFrame:
    """Kept lines; their full records are exported as CSV (overwritten), and
    ``bad_lines`` beside it counts the lines that are not JSON objects."""
    base = sinks.job_dir(spark, "dedup_export_listings", out_dir)
    lines = _lines(spark, tables).filter(F.col("file") == file)
    good, bad = listing_files.split_lines(
        sinks.written(listing_files.typed_lines(lines), os.path.join(base, "typed")))
    bad.agg(F.count(F.lit(1)).alias("bad_lines")).write.mode("overwrite").parquet(os.path.join(base, "bad_lines"))
    columns = listing_files.DEDUP_COLUMNS
    kept = sinks.written(
        listing_files.keep_first_per_key(good, ["line_id"], columns).select(*columns), os.path.join(base, "kept"))
    sinks.export_csv(good.join(kept.select("line_id"), "line_id", "left_semi"), os.path.join(base, "csv"))
    return kept


def combined_listings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The listings of both sites as one dataset, written and read back; lines
    that are not JSON objects are written aside."""
    base = sinks.job_dir(spark, "combined_listings", out_dir)
    typed = sinks.written(market.typed_by_site(_lines(spark, tables)), os.path.join(base, "typed"))
    typed.filter("not valid").select("line_id", "file", "line").write.mode("overwrite").parquet(os.path.join(base, "bad_lines"))
    return sinks.written(market.combined_listings(typed), os.path.join(base, "combined"))


def locate_listings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    return market.locate_listings(combined_listings(spark, tables, out_dir))


def cross_site_price_check(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    return market.cross_site_price_check(combined_listings(spark, tables, out_dir))


def price_model(spark: SparkSession, tables: str, out_dir: str | None = None, folds: int = 5) -> DataFrame:
    """Each sale's price beside the one that a model of the other listings
    predicts.  A model of all sales is saved under ``model``, for new listings."""
    base = sinks.job_dir(spark, "price_model", out_dir)
    listings = pricing.sales(read_table(spark, tables, "clean_listings"))
    coder = pricing.features().fit(listings)
    prepared = sinks.written(pricing.prepare(listings, coder, folds), os.path.join(base, "prepared"))
    if not prepared.isEmpty():
        PipelineModel([coder, pricing.fit(prepared)]).write().overwrite().save(os.path.join(base, "model"))
    return pricing.price_of_others(prepared, folds)


def suspect_prices(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Which sale prices can't be meant; the other listings for sale are
    written as the dataset ``cleaned``."""
    base = sinks.job_dir(spark, "suspect_prices", out_dir)
    listings = read_table(spark, tables, "clean_listings").filter("price_type = 'sell' and price is not null")
    judged = sinks.written(pricing.suspect_prices(listings, price_model(spark, tables, base)), os.path.join(base, "judged"))
    judged.filter("not suspect").drop("suspect").write.mode("overwrite").parquet(os.path.join(base, "cleaned"))
    return judged.select("listing_id", "price", "suspect")


def price_drivers(spark: SparkSession, tables: str) -> DataFrame:
    return pricing.price_drivers(read_table(spark, tables, "clean_listings"))


def price_listings(listings: DataFrame, model: str) -> DataFrame:
    """New listings with the ``predicted_price`` of a saved model."""
    return pricing.predicted_price(PipelineModel.load(model), listings).select(*listings.columns, "predicted_price")


def relisted_properties(spark: SparkSession, tables: str) -> DataFrame:
    return listing_files.relisted_properties(_lines(spark, tables))


def listings_by_province(spark: SparkSession, tables: str) -> DataFrame:
    return listing_files.listings_by_province(_lines(spark, tables))


def export_clean_csv(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """All typed listing lines exported as one CSV dataset, read back as text."""
    folder = os.path.join(sinks.job_dir(spark, "export_clean_csv", out_dir), "csv")
    sinks.export_csv(_typed_lines(spark, tables), folder)
    return sinks.read_csv_strings(spark, folder).select(*LISTING_COLUMNS)


def append_listings_jsonl(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Append the listings of both sites to their listing files and their URLs
    to the completed-URL logs; returns the listing files' lines."""
    base = sinks.job_dir(spark, "append_listings_jsonl", out_dir)
    out = None
    for source, job in (("a", "listings_structured"), ("b", "listings_from_text")):
        routed = _write_routed(spark, _routed(spark, tables, source), f"append_listings_jsonl/{job}", out_dir)
        listings, _rejects = split_routed(routed, source)
        file = listing_files.FILE_A if source == "a" else listing_files.FILE_B
        lines = sinks.append_listing_lines(spark, listings, os.path.join(base, "listings"), file,
                                           os.path.join(base, f"fetched_urls_{source}.csv"))
        out = lines if out is None else out.unionByName(lines)
    return out


# ---- logs -----------------------------------------------------------------------

def parse_dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    return logs.parse_dead_letters(read_table(spark, tables, "dead_letters"))


def dead_letter_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    return logs.dead_letter_reason_counts(parse_dead_letters(spark, tables))


def completed_ledger(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The ledger of completed URLs, written as a table and read back."""
    ledger = logs.completed_ledger(read_table(spark, tables, "completed_urls"))
    folder = os.path.join(sinks.job_dir(spark, "completed_ledger", out_dir), "ledger")
    ledger.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _discovered(spark, tables):
    a = _discover_a(spark, tables).select(F.lit("a").alias("source"), "url").distinct()
    b = _discover_b(spark, tables).select(F.lit("b").alias("source"), "url").distinct()
    return a.unionByName(b)


def pending_urls(spark: SparkSession, tables: str) -> DataFrame:
    return logs.pending_urls(_discovered(spark, tables), read_table(spark, tables, "completed_urls"))


def replay_dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    return logs.replay_dead_letters(read_table(spark, tables, "dead_letters"),
                                    read_table(spark, tables, "completed_urls"))


def _saved(spark, tables):
    good = _typed_lines(spark, tables)
    return good.filter(F.col("property_url").isNotNull()).select(
        F.when(F.col("file") == listing_files.FILE_A, F.lit("a")).otherwise(F.lit("b")).alias("source"),
        F.col("property_url").alias("url"))


def ledger_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return logs.ledger_conflicts(read_table(spark, tables, "completed_urls"),
                                 read_table(spark, tables, "dead_letters"), _saved(spark, tables))


def discovery_fetch_coverage(spark: SparkSession, tables: str) -> DataFrame:
    detail = read_table(spark, tables, "detail_fetches")
    outcomes = attempts.resolve_fetch_attempts(detail)
    return logs.discovery_fetch_coverage(
        _discovered(spark, tables), detail.select("source", "url"),
        read_table(spark, tables, "completed_urls"), outcomes)


# ---- monitoring -------------------------------------------------------------------

def fetch_health_hourly(spark: SparkSession, tables: str) -> DataFrame:
    classified = monitoring.classify_fetches(read_table(spark, tables, "detail_fetches")).dropDuplicates(
        ["capture_id"])
    return monitoring.fetch_health_hourly(classified)


def most_retried_urls(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return monitoring.most_retried_urls(read_table(spark, tables, "detail_fetches"), k)


def approx_heavy_urls(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    return monitoring.heavy_urls(read_table(spark, tables, "detail_fetches"), share)


def approx_page_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.page_size_quantiles(read_table(spark, tables, "detail_fetches"))
