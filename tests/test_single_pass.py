"""Jobs that parse each line or page once, and the optional modes.  All pages are made up for the tests."""

import json

from proplake import jobs
from proplake.operators import discovery, listing_files
from proplake.schema import DETAIL_FETCHES
from proplake.sources.tables import read_table


def page(meta=None, **house):
    head = f'<meta name="twitter:description" content="{meta}">' if meta else ""
    blocks = [{"@type": "SellAction", "price": 1}, *([{"@type": "House", **house}] if house else [])]
    scripts = "".join(f'<script type="application/ld+json">{json.dumps(b)}</script>' for b in blocks)
    return f"<html><head>{head}{scripts}</head><body></body></html>"


def captures(spark, *pages):
    rows = [(i, "a", f"/en/detail/{i}", i, 1, 200, None, html, None) for i, html in enumerate(pages)]
    return spark.createDataFrame(rows, DETAIL_FETCHES)


def test_energy_class_comes_from_meta_then_description(spark, out_dir):
    pages = captures(
        spark, page("PEB A", description="EPC C"), page(description="EPC C+"), page("PEB A"), page("bright", description="x")
    )
    pages.union(pages).write.parquet(f"{out_dir}/detail_fetches.parquet")
    found = {tuple(r) for r in jobs.extract_epc_a(spark, out_dir).collect()}
    assert found == {(0, "A"), (1, "C+"), (3, None)}


def test_search_by_subtype_covers_each_band_and_page(spark):
    grid = discovery.search_grid_by_subtype(
        spark, "https://host", {"house": ["villa"], "apartment": ["loft"]}, [(0, 10), (10, None)], 2)
    rows = grid.orderBy("query_ord", "page_num").collect()
    assert [(r.query_ord, r.page_num) for r in rows] == [(q, p) for q in range(4) for p in (1, 2)]
    start = "https://host/en/real-estate?transactiontypes=for-sale&propertytypes="
    assert rows[0].url == start + "house&propertysubtypes=villa&minprice=0&maxprice=10&noindex=1&page=1"
    assert rows[7].url == start + "apartment&propertysubtypes=loft&minprice=10&noindex=1&page=2"


def test_export_keeps_one_line_a_group_and_counts_bad_lines(spark, tables, out_dir):
    cut_off = spark.createDataFrame([(-1, listing_files.FILE_A, '{"price": ')], "line_id long, file string, line string")
    read_table(spark, tables, "listing_lines").select("line_id", "file", "line").union(cut_off).write.parquet(f"{out_dir}/in/listing_lines.parquet")
    lines = read_table(spark, f"{out_dir}/in", "listing_lines")
    kept = jobs.dedup_export_listings(spark, f"{out_dir}/in", out_dir)
    expected = listing_files.dedup_export_listings(lines)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, expected.collect()))
    mine = listing_files.parse_lines(lines.where(lines.file == listing_files.FILE_A))
    assert spark.read.parquet(f"{out_dir}/bad_lines").first()[0] == mine.where("not valid").count() > 0
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{out_dir}/csv").count() == kept.count()
