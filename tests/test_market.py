"""The dataset of both sites and what it says about prices.  All lines are made up for the tests."""

import datetime as dt
import json
import os

import duckdb
import pytest

from proplake import jobs
from proplake.operators import market
from proplake.operators.listing_files import FILE_A, FILE_B
from proplake.schema import DETAIL_FETCHES, LISTING_COLUMNS, LISTING_LINES

GENT = {"latitude": 51.05, "longitude": 3.72}
LINES = [
    (FILE_A, {"property_url": "a1", "price": "250000", "living_area_m2": 100, "postal_code": 9000, "region": "Mars", "bedrooms": "3 rooms", **GENT}),
    (FILE_A, {"property_url": "a2", "price": 250000.4, "living_area_m2": "100.04", "postal_code": 9000, **GENT}),  # the same home
    (FILE_A, {"property_url": "a3", "price": 1, "garden_area_m2": "20 m²"}),
    (FILE_B, {"property_url": "b1", "price": 250000, "living_area_m2": "120.5 m²", "bedrooms": "3 kamers", "facades": "2-3", "postal_code": 5700}),
    (FILE_B, {"property_url": "b1", "price": 7}),
    (FILE_B, {"price": 250000, "living_area_m2": 100, "total_area_m2": "1.2.3", "building_year": "geen", **GENT}),
    (FILE_B, {"price": 250000, "living_area_m2": 100, "bathrooms": 2, "floors_total": 2.5, **GENT}),
    ("other.jsonl", {"property_url": "c1", "price": 1}),
    (FILE_B, "no object"),
]


def lines(spark, rows, folder):
    text = [(i, file, json.dumps(line)) for i, (file, line) in enumerate(rows)]
    spark.createDataFrame(text, LISTING_LINES).repartition(3).write.parquet(f"{folder}/listing_lines.parquet")
    return folder


def test_both_sites_in_one_dataset(spark, out_dir):
    found = {r.line_id: r.asDict() for r in jobs.combined_listings(spark, lines(spark, LINES, f"{out_dir}/in"), f"{out_dir}/out").collect()}
    near = {"nearby_city": "Gent", "km_from_nearby_city": 0.5, "is_nearby_city_prestigious": 0, **GENT}
    flanders = {"postal_code": 9000, "region": "Flanders", "province": "East Flanders"}
    expected = {
        0: {"source": "a", "property_url": "a1", "price": 250000.0, "living_area_m2": 100.0, **flanders, **near},
        2: {"source": "a", "property_url": "a3", "price": 1.0},
        3: {"source": "b", "property_url": "b1", "price": 250000.0, "living_area_m2": 120.5, "bedrooms": 3, "facades": 23, "postal_code": 5700, "region": "Wallonia"},
        5: {"source": "b", "price": 250000.0, "living_area_m2": 100.0, **near},
        6: {"source": "b", "price": 250000.0, "living_area_m2": 100.0, "bathrooms": 2, **near},
    }
    assert found == {i: dict.fromkeys(["line_id", "source", *LISTING_COLUMNS]) | row | {"line_id": i} for i, row in expected.items()}
    assert [r.line_id for r in spark.read.parquet(f"{out_dir}/out/bad_lines").collect()] == [8]


def test_price_check_equals_its_statement(spark, tables, out_dir):
    found = sorted(map(tuple, jobs.cross_site_price_check(spark, tables, out_dir).collect()))
    (combined,) = [f.path for f in os.scandir(out_dir) if f.name == "combined"]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW combined_listings AS SELECT * FROM '{combined}/*/*.parquet'")
    assert found == sorted(con.execute(market.CROSS_SITE_PRICE_CHECK_SQL).fetchall()) and found


def test_price_check_by_hand(spark, out_dir):
    sale = {"price_type": "sell", "property_type": "House", "postal_code": 1000}
    rows = [(FILE_A, {**sale, "price": p, "property_url": f"a{p}", "latitude": p}) for p in (100, 400, 200, 300)]
    rows += [(FILE_B, {**sale, "price": p, "property_url": f"b{p}"}) for p in (500, 900, 100)]
    rows += [(FILE_A, {**sale, "postal_code": 2000, "price": 0}), (FILE_B, {**sale, "postal_code": 2000, "price": 5}), (FILE_B, {**sale, "postal_code": 3000, "price": 5})]
    rows += [(FILE_A, {**sale, "price": 9, "price_type": "rent"}), (FILE_B, {**sale, "price": None})]
    expected = [(1000, "House", 4, 3, 250.0, 500.0, 2.0), (2000, "House", 1, 1, 0.0, 5.0, None)]
    for k, those in enumerate((rows, rows + rows[:7])):  # lines appended again change nothing
        found = jobs.cross_site_price_check(spark, lines(spark, those, f"{out_dir}/{k}"), f"{out_dir}/out{k}")
        assert sorted(map(tuple, found.collect())) == expected


def test_places_of_listings_without_coordinates(spark, out_dir):
    rows = [(FILE_A, {"postal_code": 9000, "latitude": lat, "longitude": lon, "price": lat}) for lat, lon in ((51.0, 3.0), (51.2, 3.8), (51.1, 3.5))]
    rows += [(FILE_B, {"postal_code": 9000}), (FILE_B, {"postal_code": 9000, "latitude": 1.0}), (FILE_B, {"postal_code": 1000}), (FILE_B, {})]
    found = {r.line_id: r for r in jobs.locate_listings(spark, lines(spark, rows, f"{out_dir}/in"), f"{out_dir}/out").collect()}
    assert {i: (r.latitude, r.longitude, r.estimated) for i, r in found.items()} == {
        0: (51.0, 3.0, False), 1: (51.2, 3.8, False), 2: (51.1, 3.5, False), 3: (51.1, 3.5, True), 4: (51.1, 3.5, True), 5: (None,) * 3, 6: (None,) * 3,
    }
    assert found[3].nearby_city == found[2].nearby_city == "Gent" and found[5].nearby_city is found[6].km_from_nearby_city is None


def test_deliveries_fill_what_the_crawl_lacks(spark, out_dir):
    page = lambda price: f"<h1>Huis</h1><b>€ {price}</b>" + " " * 1000
    row = lambda i, url, attempt, status, html, source="b", day=1: (i, source, url, i, attempt, status, None if status else "reset", html, dt.datetime(2026, 9, day))
    crawl = [row(1, "has", 1, 200, page(1)), row(2, "failed", 1, 404, "gone"), row(3, "busy", 1, 429, "busy"), row(4, "has", 1, 404, "gone", "a")]
    deliveries = [
        row(11, "has", 1, 200, page(2)), row(12, "failed", 5, 200, page(3), day=3), row(13, "failed", 2, 200, page(4), day=2), row(13, "failed", 2, 200, page(4), day=2),
        row(14, "failed", 1, 200, "short"), row(15, "busy", 6, 200, page(5)), row(16, "new", 3, 200, page(6)), row(17, "new", 0, 200, page(7), day=1),
        row(18, "has", 1, 200, "<html>" + " " * 1000, "a"), row(19, "other", 1, 200, page(8), None), row(20, "late", 1, None, None),
    ]
    for name, rows in (("detail_fetches", crawl), ("fetch_deliveries", deliveries)):
        spark.createDataFrame(rows, DETAIL_FETCHES).repartition(3).write.parquet(f"{out_dir}/in/{name}.parquet")
    found = jobs.recover_listings(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert found.columns == ["source", *LISTING_COLUMNS]
    assert sorted((r.source, r.property_url, r.price) for r in found.collect()) == [("b", "failed", 4.0), ("b", "new", 6.0)]
    aside = {name: spark.read.parquet(f"{out_dir}/out/{name}").collect() for name in ("quarantine", "rejects/site_a", "rejects/site_b")}
    assert sorted(r.capture_id for r in aside["quarantine"]) == [17, 19]
    assert [(r.url, r.reason) for r in aside["rejects/site_a"]] == [("has", "no_data")] and not aside["rejects/site_b"]
    assert sorted(r.value for r in spark.read.text(f"{out_dir}/out/fetched_urls_b.csv").collect()) == ["failed", "new"]
