"""Operators on small made-up captures and lines, checked against hand-worked
values or a brute-force computation."""

import datetime as dt
import json

from pyspark.sql import functions as F

from proplake import schema
from proplake.functions.markup import extract
from proplake.operators import discovery, listing_files

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)
BODY = "<html>" + "x" * 1000 + "</html>"  # made up: long enough to be accepted


def _captures(spark, rows):
    full = []
    for i, (url, attempt, status, html, minute) in enumerate(rows):
        full.append((i + 1, "a", url, 7, attempt, status, None if status is not None else "boom", html,
                     T0 + dt.timedelta(minutes=minute)))
    return spark.createDataFrame(full, schema.DETAIL_FETCHES)


def test_markup_pass():
    # made-up page: a commented and a scripted link must not count
    page = (
        '<div class="data-row-wrapper"><div class="row"><div><h4>Garden</h4><p>Yes</p></div></div>'
        '<div><h4>Surface garden</h4></div></div><!-- <a href="/en/detail/x/y/z/q/r"> -->'
        '<script>var s = "<a href=/en/detail/no>";</script><a href=\'/en/detail/a?x=1&amp;y=2\'>A</a>'
        '<h1>Huis <b>te</b> koop</h1><a href="#location"> Dorp 1, 2960 Brecht </a>'
        '<div><span> Tuin </span><span> Ja <i>!</i></span></div><div><span>Subtype: </span></div>'
        '<meta name="twitter:description">'
    )
    got = extract(page, ["links", "rows", "siblings", "text"], labels=["Tuin"])
    assert got["links"] == [{"kind": "href", "value": "/en/detail/a?x=1&y=2"}, {"kind": "href", "value": "#location"}]
    assert [(r["label"], r["raw"], r["has_p"]) for r in got["rows"]] == [
        ("Garden", "Yes", True), ("Garden", "Yes", True), ("Surface garden", None, False)]
    assert got["siblings"] == [{"label": "Tuin", "raw": "Ja!"}, {"label": "Subtype", "raw": None}]
    assert got["h1"] == "Huis te koop"
    assert got["location"] == " Dorp 1, 2960 Brecht "
    assert got["has_meta"] is True and got["has_meta_content"] is False and got["meta_description"] is None
    assert "var s" not in got["page_text"]


def _lines(spark, records):
    rows = []
    for i, rec in enumerate(records):
        line = rec if isinstance(rec, str) else json.dumps(rec)
        rows.append((i + 1, listing_files.FILE_A, line))
    return spark.createDataFrame(rows, schema.LISTING_LINES)


def test_dedup_rules_and_idempotence(spark):
    place = {"latitude": 50.1, "longitude": 4.2, "living_area_m2": 100}
    records = [
        dict(place, price=250000, property_url="p1"),
        dict(place, price=250000.5, property_url="p2"),      # rounds to 250000 (half to even)
        dict(place, price=250001.5, property_url="p3"),      # rounds to 250002: kept
        {"latitude": 51.0, "longitude": 3.0, "living_area_m2": 120, "price": "300000", "property_url": "q1"},
        {"latitude": 51.0, "longitude": 3.0, "total_area_m2": 120, "price": 300000, "property_url": "q2"},
        {"price": 1, "property_url": "n1"},
        {"price": 1, "property_url": "n2"},
        '{"price": 5, "property_url": "cut',                  # cut-off line: not JSON
    ]
    kept = listing_files.dedup_export_listings(_lines(spark, records))
    assert sorted(r.line_id for r in kept.collect()) == [1, 3, 4, 6]
    again = kept.select(
        "line_id",
        F.lit(listing_files.FILE_A).alias("file"),
        F.to_json(F.struct("property_url", "latitude", "longitude", "living_area_m2", "total_area_m2",
                           "price")).alias("line"))
    assert sorted(r.line_id for r in listing_files.dedup_export_listings(again).collect()) == [1, 3, 4, 6]
    relisted = listing_files.relisted_properties(_lines(spark, records)).collect()
    assert sorted((r.line_id, r.kept_line_id) for r in relisted) == [(2, 1), (5, 4), (7, 6)]


def test_scan_listing_lines_typing(spark):
    records = [{"price": "250000", "bedrooms": "3", "living_area_m2": "120 m²", "city": 5, "postal_code": 1000.0},
               "[1, 2]", '{"price": ']
    good, bad = listing_files.scan_listing_lines(_lines(spark, records))
    row = good.collect()[0]
    assert (row.price, row.bedrooms, row.living_area_m2, row.city, row.postal_code) == (250000.0, 3, None, None,
                                                                                        None)
    assert sorted(r.line_id for r in bad.collect()) == [2, 3]


def _search(spark, pages):
    rows = []
    for i, (crawl, url, status, html) in enumerate(pages):
        rows.append((i + 1, "a", crawl, url, status, None if status else "boom", html, T0))
    return spark.createDataFrame(rows, schema.SEARCH_FETCHES)


def test_pagination_cutoff_no_links(spark):
    grid = discovery.search_grid_banded(spark)
    q0 = grid.filter("query_ord = 0").orderBy("page_num").collect()
    host = "https://www.huizen-a.example"

    def links(*ids):
        return "".join(f'<a href="{host}/en/detail/{t}/for-sale/1000/x/{i}">l</a>' for t, i in ids)
    pages = [
        (1, q0[0].url, 200, links(("villa", "a1"))),
        (1, q0[1].url, None, None),
        (1, q0[2].url, 200, links(("land", "b1"))),
        (1, q0[3].url, 200, "<p>no results</p>"),
        (1, q0[4].url, 200, links(("villa", "c1"))),
    ]
    search = _search(spark, pages)
    placed = discovery.grid_pages(discovery.page_links(search), grid, discovery.search_grid_paged(spark))
    kept = discovery.pagination_cutoff(placed).select("page_num").collect()
    assert sorted(r.page_num for r in kept) == [1, 3]


def test_caps(spark):
    first = spark.createDataFrame(
        [(1, f"u{p}{k}", 0, p, k) for p in (1, 2, 3) for k in range(3)],
        "crawl_id bigint, url string, query_ord int, page_num int, pos int")
    ranked = discovery.rank_first_seen(first)
    assert sorted(r.rank for r in ranked.filter("rank <= 5").collect()) == [1, 2, 3, 4, 5]
    progress = first.groupBy("crawl_id", "query_ord", "page_num").agg(F.count(F.lit(1)).alias("n_new")) \
        .withColumn("source", F.lit("b"))
    from pyspark.sql import Window
    w = Window.partitionBy("crawl_id").orderBy("query_ord", "page_num")
    progress = progress.withColumn("running_total", F.sum("n_new").over(w))
    kept = discovery.cap_pages_by_target(progress, 5).collect()
    assert sum(r.n_new for r in kept) == 6
