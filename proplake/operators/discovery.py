"""Discovery: search-result captures -> listing links -> URL lists.

The search grids are small dimensions generated from their facets (their size
is fixed by the parameters, never by the data), so matching captures to the
grid is a broadcast join.  Per-page work (link extraction, banning) is narrow.
Ordering rules ("first empty page", "first seen", running totals) are windows
over the *pages* of one crawl or query, which the grid bounds; URL-level work is
hash aggregation with map-side combine, so a URL shown on many pages never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proplake import lookups
from proplake.functions.markup import markup
from proplake.functions.urls import segment, segments

DEFAULT_MODES = {"a": "contains", "b": "prefix"}


# ---- grids -------------------------------------------------------------------

def search_grid_banded(spark: SparkSession, host: str = lookups.HOST_A,
                       provinces=lookups.PROVINCES_A, bands=lookups.PRICE_BANDS_A,
                       max_pages: int = lookups.MAX_PAGES_A) -> DataFrame:
    """Site-A search URLs: province x price band x page.

    query_ord = province index * number of bands + band index.  The last band
    has no upper bound and so no ``maxprice`` parameter."""
    facets = [(f"for-sale,in-public-sale&provinces={p}", p) for p in provinces]
    return _banded_urls(spark, host, facets, "province string", bands, max_pages)


def search_grid_by_subtype(spark: SparkSession, host: str = lookups.HOST_A, subtypes=lookups.SUBTYPES_A,
                           bands=lookups.PRICE_BANDS_A, max_pages: int = lookups.MAX_PAGES_SUBTYPE) -> DataFrame:
    """Site-A search URLs: (property type, subtype) x price band x page, in
    the order and with the columns of ``search_grid_banded``, but for
    property_type and property_subtype in the place of province."""
    facets = [(f"for-sale&propertytypes={t}&propertysubtypes={s}", t, s) for t, names in subtypes.items() for s in names]
    return _banded_urls(spark, host, facets, "property_type string, property_subtype string", bands, max_pages)


def _banded_urls(spark, host, facets, columns, bands, max_pages):
    """URLs for each facet (its search parameters, then the values of ``columns``), price band and page."""
    queries = spark.createDataFrame(
        [
            (fi * len(bands) + bi, *facet, lo, hi)
            for fi, facet in enumerate(facets)
            for bi, (lo, hi) in enumerate(bands)
        ],
        f"query_ord int, _facet string, {columns}, min_price int, max_price int",
    )
    pages = spark.range(1, max_pages + 1).select(F.col("id").cast("int").alias("page_num"))
    base = F.concat(
        F.lit(host + "/en/real-estate?transactiontypes="),
        F.col("_facet"),
        F.lit("&minprice="), F.col("min_price").cast("string"),
        F.when(F.col("max_price").isNotNull(), F.concat(F.lit("&maxprice="), F.col("max_price").cast("string")))
        .otherwise(F.lit("")),
        F.lit("&noindex=1&page="),
    )
    return queries.crossJoin(pages).withColumn("url", F.concat(base, F.col("page_num").cast("string"))).drop("_facet")


def search_grid_paged(spark: SparkSession, host: str = lookups.HOST_B,
                      types=lookups.TYPES_B, max_pages: int = lookups.MAX_PAGES_B) -> DataFrame:
    """Site-B search URLs: property type x page; page 1 carries no ``?page=``."""
    queries = spark.createDataFrame(list(enumerate(types)), "query_ord int, property_type string")
    pages = spark.range(1, max_pages + 1).select(F.col("id").cast("int").alias("page_num"))
    url = F.concat(
        F.lit(host + "/en/search/for-sale/"), F.col("property_type"),
        F.when(F.col("page_num") > 1, F.concat(F.lit("?page="), F.col("page_num").cast("string")))
        .otherwise(F.lit("")),
    )
    return queries.crossJoin(pages).withColumn("url", url)


# ---- links -------------------------------------------------------------------

def _mode_filter(mode, host_b):
    """(predicate on a {kind, value} link, output value) for a link mode."""
    if mode == "contains":
        return (lambda x: (x["kind"] == "href") & x["value"].contains("/en/detail/"),
                lambda x: x["value"])
    if mode == "prefix":
        return (lambda x: (x["kind"] == "href") & x["value"].startswith("/en/for-sale/"),
                lambda x: F.concat(F.lit(host_b), x["value"]))
    if mode == "data_url":
        return (lambda x: (x["kind"] == "data_url") & x["value"].contains("/detail/"),
                lambda x: x["value"])
    raise ValueError(f"unknown link mode {mode!r}")


def page_links(search: DataFrame, mode: str | None = None, host_b: str = lookups.HOST_B) -> DataFrame:
    """The captures of ``kept_links``, each once.  Re-delivered copies (equal
    capture_id) collapse after extraction, so only the slim link arrays, never
    the page bodies, are shuffled."""
    return kept_links(search, mode, host_b).dropDuplicates(["capture_id"])


def kept_links(search: DataFrame, mode: str | None = None, host_b: str = lookups.HOST_B) -> DataFrame:
    """Search captures with a ``links`` array of kept link values in document
    order.  Pages without a body get an empty array.  The mode is 'contains'
    for site A and 'prefix' for site B unless one is given."""
    parsed = search.withColumn("_m", markup(F.col("html"), ["links"]))
    raw = F.coalesce(F.col("_m.links"), F.array().cast("array<struct<kind:string,value:string>>"))

    def kept(m):
        pred, value = _mode_filter(m, host_b)
        return F.transform(F.filter(raw, pred), value)

    if mode is not None:
        links = kept(mode)
    else:
        links = F.when(F.col("source") == "a", kept(DEFAULT_MODES["a"])).otherwise(kept(DEFAULT_MODES["b"]))
    return parsed.withColumn("links", links).drop("_m", "html")


def explode_links(pages: DataFrame, keep=("capture_id",)) -> DataFrame:
    """One row per link occurrence: ``keep`` columns, pos (0-based) and url."""
    return pages.select(*keep, F.posexplode("links").alias("pos", "url")).withColumn("pos", F.col("pos").cast("int"))


def extract_links(search: DataFrame, mode: str | None = None, host_b: str = lookups.HOST_B) -> DataFrame:
    """capture_id, pos, url for every kept link of pages with a body."""
    pages = page_links(search.filter(F.col("html").isNotNull()), mode, host_b)
    return explode_links(pages)


def banned_link(url, banned=lookups.BANNED_CATEGORIES, project_segment=lookups.PROJECT_SEGMENT):
    """True for a site-A link that must not be fetched: fewer than six
    segments, a banned category in segment 5, or a project page (segment 4)."""
    return (
        (F.size(segments(url)) < 6)
        | segment(url, 5).isin(list(banned))
        | (segment(url, 4) == project_segment)
    )


def drop_banned_links(links: DataFrame, banned=lookups.BANNED_CATEGORIES,
                      project_segment=lookups.PROJECT_SEGMENT) -> DataFrame:
    """Keep only in-scope link occurrences; other links of a page stay."""
    return links.filter(~banned_link(F.col("url"), banned, project_segment))


def distinct_urls(links: DataFrame) -> DataFrame:
    """url, times_seen over in-scope link occurrences (exact strings)."""
    return links.groupBy("url").agg(F.count(F.lit(1)).alias("times_seen"))


# ---- pages in crawl order ------------------------------------------------------

def grid_pages(search: DataFrame, grid_a: DataFrame, grid_b: DataFrame) -> DataFrame:
    """Captured search pages placed in their grid: crawl_id, source, query_ord,
    page_num.  Rows whose URL is in neither grid drop out; when a page was
    captured twice in one crawl the lower capture_id counts.  The grids are
    bounded by their parameters, so they are broadcast."""
    grid = (
        grid_a.select(F.lit("a").alias("source"), "url", "query_ord", "page_num")
        .unionByName(grid_b.select(F.lit("b").alias("source"), "url", "query_ord", "page_num"))
    )
    placed = search.join(F.broadcast(grid), ["source", "url"], "inner")
    first = Window.partitionBy("crawl_id", "source", "query_ord", "page_num").orderBy("capture_id")
    return placed.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")


def page_link_counts(pages: DataFrame) -> DataFrame:
    """Per placed page: failed, n_links, and its link array (NULL-safe)."""
    return (
        pages.withColumn("failed", F.col("status").isNull())
        .withColumn("links", F.when(F.col("failed"), F.array().cast("array<string>")).otherwise(F.col("links")))
        .withColumn("n_links", F.size("links"))
    )


def discovery_progress(placed: DataFrame) -> DataFrame:
    """Per captured grid page: links found, new URLs and the running total of
    distinct URLs per crawl and source, walking pages by (query_ord, page_num).

    A URL's first page comes from one hash aggregation over link occurrences;
    only the per-page counts go through the window, which the grid bounds."""
    pages = page_link_counts(placed)
    occ = pages.select("crawl_id", "source", "query_ord", "page_num", F.explode("links").alias("url"))
    first = (
        occ.groupBy("crawl_id", "source", "url")
        .agg(F.min(F.struct("query_ord", "page_num")).alias("p"))
        .groupBy("crawl_id", "source", F.col("p.query_ord").alias("query_ord"), F.col("p.page_num").alias("page_num"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_new"))
    )
    w = Window.partitionBy("crawl_id", "source").orderBy("query_ord", "page_num")
    return (
        pages.select("crawl_id", "source", "query_ord", "page_num", "capture_id", "failed", "n_links")
        .join(first, ["crawl_id", "source", "query_ord", "page_num"], "left")
        .withColumn("n_new", F.coalesce("n_new", F.lit(0)))
        .withColumn("running_total", F.sum(F.col("n_new").cast("bigint")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )


def cap_pages_by_target(progress: DataFrame, target: int = lookups.TARGET_B) -> DataFrame:
    """Pages kept while the running total before them is below ``target``;
    the first page of a crawl is always kept, so the last kept page may
    overshoot the target."""
    w = Window.partitionBy("crawl_id", "source").orderBy("query_ord", "page_num")
    prev = F.lag("running_total").over(w)
    return progress.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") < target)
    ).drop("_prev")


def pagination_cutoff(placed: DataFrame, mode: str = "no_links") -> DataFrame:
    """Per crawl and query, the pages before the query ran dry.

    ``no_links``: the first fetched page without links stops the query.
    ``no_new_links``: the first fetched page adding no URL unseen on earlier
    pages of the same crawl and query stops it.  Failed fetches are skipped:
    they stop nothing and are not kept."""
    pages = page_link_counts(placed)
    q = Window.partitionBy("crawl_id", "query_ord")
    if mode == "no_links":
        stop = F.min(F.when(~F.col("failed") & (F.col("n_links") == 0), F.col("page_num"))).over(q)
        staged = pages.withColumn("_stop", stop)
    elif mode == "no_new_links":
        ok = pages.filter(~F.col("failed"))
        occ = ok.select("crawl_id", "query_ord", "page_num", F.explode("links").alias("url"))
        first = (
            occ.groupBy("crawl_id", "query_ord", "url").agg(F.min("page_num").alias("page_num"))
            .groupBy("crawl_id", "query_ord", "page_num").agg(F.count(F.lit(1)).alias("_new"))
        )
        staged = (
            pages.join(first, ["crawl_id", "query_ord", "page_num"], "left")
            .withColumn("_stop", F.min(F.when(~F.col("failed") & F.col("_new").isNull(), F.col("page_num"))).over(q))
        )
    else:
        raise ValueError(f"unknown cutoff mode {mode!r}")
    return staged.filter(
        ~F.col("failed") & (F.col("_stop").isNull() | (F.col("page_num") < F.col("_stop")))
    ).drop("_stop", "_new")


def first_seen_urls(occurrences: DataFrame) -> DataFrame:
    """Per crawl and url, the smallest (query_ord, page_num, pos), ties broken
    by the lower capture_id; a map-side-combined aggregation."""
    best = F.min(F.struct("query_ord", "page_num", "pos", "capture_id")).alias("b")
    return occurrences.groupBy("crawl_id", "url").agg(best).select(
        "crawl_id", "url",
        F.col("b.query_ord").alias("query_ord"),
        F.col("b.page_num").alias("page_num"),
        F.col("b.pos").alias("pos"),
    )


def rank_first_seen(first: DataFrame, order_within_page=("pos", "url")) -> DataFrame:
    """1-based rank of each URL per crawl in first-seen order.

    rank = URLs first seen on earlier pages + order within its own page.  The
    page offsets come from a window over per-page counts and the in-page order
    from a window over one page, so no task ever holds a whole crawl."""
    per_page = first.groupBy("crawl_id", "query_ord", "page_num").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("crawl_id").orderBy("query_ord", "page_num")
    offsets = per_page.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    in_page = Window.partitionBy("crawl_id", "query_ord", "page_num").orderBy(*order_within_page)
    return (
        first.join(offsets, ["crawl_id", "query_ord", "page_num"])
        .withColumn("rank", (F.col("_before") + F.row_number().over(in_page)).cast("int"))
        .drop("_before")
    )
