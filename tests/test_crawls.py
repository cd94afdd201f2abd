"""A small crawl of both sites followed by hand through discovery, logs and summary.  All rows are made up for the tests."""

import json

import pytest

from proplake import jobs
from proplake.operators import discovery
from proplake.schema import COMPLETED_URLS, DETAIL_FETCHES, LISTING_COLUMNS, LISTING_LINES, SEARCH_FETCHES

A, B = "https://www.huizen-a.example", "https://www.woning-b.example"
SEARCH_A = A + "/en/real-estate?transactiontypes=for-sale,in-public-sale&provinces=antwerp&minprice={}&noindex=1&page={}"
HOMES = [f"{A}/en/detail/villa/for-sale/1000/brussel/v{i}" for i in range(5)]
BANNED = [f"{A}/en/detail/land/for-sale/1000/brussel/x", f"{A}/en/projectdetail/en/detail/x", "/en/detail/"]


def links(*urls):
    return "".join(f'<a href="{url}">home</a>' for url in urls) + '<a href="/en/contact">contact</a><!-- <a href="/en/detail/a/b/c/d/e">old</a> -->'


def house(n):
    return f"/en/for-sale/1000-brussel/{n}"


PAGES = [
    # site A, cheapest homes of the first province: page 4 has run dry, so page 5 doesn't count
    ("a", SEARCH_A.format("0&maxprice=100000", 1), 200, links(HOMES[0], BANNED[0], HOMES[0])),
    ("a", SEARCH_A.format("0&maxprice=100000", 2), None, None),
    ("a", SEARCH_A.format("0&maxprice=100000", 3), 200, links(HOMES[1], *BANNED[1:])),
    ("a", SEARCH_A.format("0&maxprice=100000", 4), 500, links()),
    ("a", SEARCH_A.format("0&maxprice=100000", 5), 200, links(HOMES[2])),
    # the dearest: page 2 only repeats page 1
    ("a", SEARCH_A.format("800000", 1), 200, links(HOMES[3])),
    ("a", SEARCH_A.format("800000", 2), 200, links(HOMES[3])),
    ("a", SEARCH_A.format("800000", 3), 200, links(HOMES[4])),
    ("a", A + "/en/other", 200, links(HOMES[4])),
    # site B
    ("b", B + "/en/search/for-sale/house", 200, links(house(1), house(2), house(1))),
    ("b", B + "/en/search/for-sale/house?page=2", 500, links()),
    ("b", B + "/en/search/for-sale/house?page=3", 200, links(house(2), house(3))),
    ("b", B + "/en/search/for-sale/apartment", 200, links(house(3), house(4))),
    ("b", B + "/en/search/for-sale/apartment?page=2", 200, links(house(5))),
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    rows = [(i, source, 7, url, status, None if status else "reset", html, None) for i, (source, url, status, html) in enumerate(PAGES)]
    spark.createDataFrame([*rows, rows[0]], SEARCH_FETCHES).repartition(3).write.parquet(f"{folder}/search_fetches.parquet")
    logged = [(f" {HOMES[0]}\r", "fetched_urls_a.csv"), (HOMES[1].replace("/en/", "/fr/"), "fetched_urls_a.csv"), (B + house(2), "fetched_urls_b.csv"), ("\r", "fetched_urls_b.csv")]
    spark.createDataFrame(logged, COMPLETED_URLS).write.parquet(f"{folder}/completed_urls.parquet")
    whole = dict.fromkeys(LISTING_COLUMNS)
    lines = [("a", json.dumps(whole)), ("a", json.dumps(whole)), ("a", json.dumps({**whole, "zoo": 1, "Price": 2})), ("b", '{"city": null}'), ("b", "cut"), ("b", "[]")]
    lines = [(i, f"properties_{file}.jsonl", line) for i, (file, line) in enumerate(lines)]
    spark.createDataFrame(lines, LISTING_LINES).write.parquet(f"{folder}/listing_lines.parquet")
    page = "<h1>Huis</h1>" + " " * 1000
    fetches = [("a", HOMES[0], 200, page), ("a", HOMES[1], 404, "gone"), ("a", HOMES[2], 429, "busy"), ("b", B + house(1), 200, page)]
    fetches = [(i, source, url, i, 1, status, None, html, None) for i, (source, url, status, html) in enumerate(fetches)]
    spark.createDataFrame([*fetches, fetches[0]], DETAIL_FETCHES).write.parquet(f"{folder}/detail_fetches.parquet")
    return folder


def found(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


def test_search_urls_of_site_b(spark):
    grid = discovery.search_grid_paged(spark, "https://host", ["house", "flat"], 2).orderBy("query_ord", "page_num").collect()
    assert [r.url.removeprefix("https://host/en/search/for-sale/") for r in grid] == ["house", "house?page=2", "flat", "flat?page=2"]


def test_links_in_scope(spark, crawl):
    assert found(jobs.drop_banned_links(spark, crawl)) == sorted([(0, 0, HOMES[0]), (0, 2, HOMES[0]), (2, 0, HOMES[1]), (4, 0, HOMES[2]), (5, 0, HOMES[3]), (6, 0, HOMES[3]), (7, 0, HOMES[4]), (8, 0, HOMES[4])], key=repr)
    assert found(jobs.distinct_urls(spark, crawl)) == [(url, n) for url, n in zip(HOMES, (2, 1, 1, 2, 2))]


def test_pages_before_a_query_runs_dry(spark, crawl):
    assert found(jobs.pagination_cutoff(spark, crawl), "query_ord", "page_num") == [(0, 1), (0, 3), (8, 1), (8, 2), (8, 3)]
    assert found(jobs.pagination_cutoff(spark, crawl, "no_new_links"), "query_ord", "page_num") == [(0, 1), (0, 3), (8, 1)]


def test_progress_of_discovery(spark, crawl):
    progress = found(jobs.discovery_progress(spark, crawl))
    a = [(0, 1, False, 3, 2, 2), (0, 2, True, 0, 0, 2), (0, 3, False, 3, 3, 5), (0, 4, False, 0, 0, 5), (0, 5, False, 1, 1, 6), (8, 1, False, 1, 1, 7), (8, 2, False, 1, 0, 7), (8, 3, False, 1, 1, 8)]
    b = [(0, 1, False, 3, 2, 2), (0, 2, False, 0, 0, 2), (0, 3, False, 2, 1, 3), (1, 1, False, 2, 1, 4), (1, 2, False, 1, 1, 5)]
    assert progress == [(7, source, *row) for source, rows in (("a", a), ("b", b)) for row in rows]


def test_first_places_of_urls(spark, crawl):
    expected = [(7, B + house(1), 0, 1, 0), (7, B + house(2), 0, 1, 1), (7, B + house(3), 0, 3, 1), (7, B + house(4), 1, 1, 1), (7, B + house(5), 1, 2, 0)]
    assert found(jobs.first_seen_urls(spark, crawl)) == expected


def test_url_lists_are_written_with_a_header(spark, crawl, out_dir):
    assert found(jobs.discover_listing_urls_a(spark, crawl, f"{out_dir}/a")) == [(HOMES[i],) for i in (0, 1, 3, 4)]
    ranked = jobs.discover_listing_urls_b(spark, crawl, f"{out_dir}/b", target=3)
    assert found(ranked) == [(7, B + house(n), n) for n in (1, 2, 3)]
    for site, n in (("a", 4), ("b", 3)):
        read = spark.read.option("header", True).csv(f"{out_dir}/{site}/urls")
        assert read.columns[0] == "url" and read.count() == n
    assert jobs.discover_listing_urls_b(spark, crawl, f"{out_dir}/c").count() == 5


def test_completed_urls_are_not_pending(spark, crawl):
    assert found(jobs.pending_urls(spark, crawl)) == [*(("a", HOMES[i]) for i in (1, 3, 4)), *(("b", B + house(n)) for n in (1, 3, 4, 5))]


def test_keys_of_listing_lines(spark, crawl):
    rows = {r.line_id: (r.conforms, r.missing_keys, r.extra_keys) for r in jobs.conform_schema(spark, crawl).collect()}
    assert rows[0] == rows[1] == (True, [], []) and rows[2] == (False, [], ["Price", "zoo"])
    assert rows[3] == (False, [c for c in LISTING_COLUMNS if c != "city"], []) and rows[4] == rows[5] == (None, [], [])


def test_url_fields_and_english_form(spark, out_dir):
    urls = {  # English form; subtype, postal code, city, whether the path is bad
        "https://a/fr/detail/villa/sale/9000/gent/1": ("https://a/en/detail/villa/sale/9000/gent/1", "villa", 9000, "gent", False),
        "https://a/nl/detail/loft/sale/ +0900 /fr/": ("https://a/en/detail/loft/sale/ +0900 /en/", "loft", 900, "fr", False),
        "https://a/fr/detail/villa/sale/9000": ("https://a/en/detail/villa/sale/9000", None, None, None, True),
        "https://a/Fr/detail/villa/sale/9000.0/gent": ("https://a/Fr/detail/villa/sale/9000.0/gent", None, None, None, True),
        "https://a/en/detail/villa/sale/99999999999/gent": ("https://a/en/detail/villa/sale/99999999999/gent", None, None, None, True),
    }
    rows = [(i, "a", url, i, 1, 200, None, "", None) for i, url in enumerate(urls)]
    spark.createDataFrame([*rows, rows[0]], DETAIL_FETCHES).write.parquet(f"{out_dir}/detail_fetches.parquet")
    assert found(jobs.canonicalize_urls(spark, out_dir)) == sorted((url, english) for url, (english, *_) in urls.items())
    assert {url: tuple(fields) for url, *fields in found(jobs.url_path_fields(spark, out_dir))} == {url: tuple(fields) for url, (_, *fields) in urls.items()}


def test_last_value_of_a_label_wins(spark, out_dir):
    rows = "".join(f"<div><h4>{label}</h4>{value}</div>" for label, value in [
        ("Surface garden", "<p>50 m²</p>"), ("Surface garden", "<p>n/a</p>"), ("Garage", "<p>Yes</p>"), ("garage", "<p>No</p>"), ("Furnished", ""), ("Number of floors", "<p>two</p>"),
    ])
    page_a = f'<div class="data-row-wrapper">{rows}</div>' + "".join(
        f'<script type="application/ld+json">{block}</script>' for block in ('{"@type": "House", "x": 1}', '{"@type": "House", "x": 2}', '{"@type": "House", "x": ', '[{"@type": "House"}]', '{"@type": ["House"]}'))
    page_b = "<div><span>Garage</span><span>Ja</span></div><div><span>Parking</span><span>2 of 3</span></div><div><span>Subtype</span><span>Villa</span></div>"
    pages = [(1, "a", "u", 1, 1, 200, None, page_a, None), (2, "b", "w", 2, 1, 200, None, page_b, None)]
    spark.createDataFrame([*pages, *pages], DETAIL_FETCHES).write.parquet(f"{out_dir}/detail_fetches.parquet")
    mapped = found(jobs.map_labels(spark, out_dir), "source", "pos", "column_name", "raw", "has_p")
    assert mapped == [
        ("a", 0, "garden_area_m2", "50 m²", True), ("a", 1, "garden_area_m2", "n/a", True), ("a", 2, "has_garage", "Yes", True), ("a", 4, "furnished", None, False),
        ("a", 5, "floors_total", "two", True), ("b", 0, "has_garage", "Ja", True), ("b", 1, "parking_count", "2 of 3", True),
    ]
    wide = {r.capture_id: {k: v for k, v in r.asDict().items() if v is not None} for r in jobs.pivot_attributes(spark, out_dir).collect()}
    assert wide == {1: {"capture_id": 1, "has_garage": 1}, 2: {"capture_id": 2, "has_garage": 1, "parking_count": 23}}
    assert found(jobs.jsonld_blocks(spark, out_dir)) == [(1, "House", '{"@type": "House", "x": 2}')]
