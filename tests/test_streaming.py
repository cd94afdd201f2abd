"""Streaming jobs fed the tables in several files, out of order, with a
replayed file: their final state must equal the batch jobs."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from proplake import jobs, streaming
from proplake.schema import DETAIL_FETCHES


def _split(tables, name, parts, folder):
    """Write ``name`` as several files, last rows first, plus one repeated file."""
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    n = table.num_rows
    step = max(1, n // parts)
    chunks = [table.slice(i, step) for i in range(0, n, step)][::-1]
    chunks.append(chunks[0])
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(folder, f"part-{i:03d}.parquet"))


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_fetch_outcomes_equals_batch(spark, tables):
    root = tempfile.mkdtemp(prefix="stream-in-")
    _split(tables, "detail_fetches", 4, os.path.join(root, "detail_fetches.parquet"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming.stream_fetch_outcomes(spark, root, out_dir=out, max_files_per_trigger=1)
    assert _as_set(got) == _as_set(jobs.resolve_fetch_attempts(spark, tables))


def test_stream_dedup_equals_batch(spark, tables):
    root = tempfile.mkdtemp(prefix="stream-in-")
    _split(tables, "listing_lines", 3, os.path.join(root, "listing_lines.parquet"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streaming.stream_dedup_listing_lines(spark, root, out_dir=out, max_files_per_trigger=1)
    want = jobs.dedup_export_listings(spark, tables, out_dir=tempfile.mkdtemp(prefix="dedup-"))
    assert _as_set(got) == _as_set(want)


def test_incremental_ingest_stores_what_the_batch_jobs_give(spark, tables):
    root, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    folder = os.path.join(root, "detail_fetches.parquet")
    _split(tables, "detail_fetches", 4, os.path.join(root, "all"))
    os.makedirs(folder)
    files = sorted(os.scandir(os.path.join(root, "all")), key=lambda f: f.name)
    for arrived in (files[:2], files[2:], []):  # then a restart with nothing new
        for file in arrived:
            shutil.copy(file.path, folder)
        ledger = streaming.incremental_ingest(spark, root, out_dir=out, max_files_per_trigger=1)

    stored = {name: spark.read.parquet(os.path.join(out, name)) for name in ("listings", "rejects")}
    expected = {"a": jobs.listings_structured(spark, tables), "b": jobs.listings_from_text(spark, tables)}
    for source, listings in expected.items():
        assert _as_set(stored["listings"].where(f"source = '{source}'").drop("source")) == _as_set(listings)
    routed = [jobs._routed(spark, tables, s).selectExpr(f"'{s}' as source", "url", "reason") for s in "ab"]
    routed = _as_set(routed[0].union(routed[1]))
    assert _as_set(stored["rejects"].select("source", "url", "reason")) == [r for r in routed if r[2]]
    assert sorted(((r.source, r.url, r.reason) for r in ledger.collect()), key=repr) == routed
    assert {(r.state, r.reason is None) for r in ledger.collect()} == {("listed", True), ("rejected", False)}


def test_a_late_attempt_replaces_what_was_stored(spark):
    """Rows made up for the test: a page is accepted, then an earlier answer to the same attempt arrives, then the next attempt."""
    root, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    url = "https://b.example/en/for-sale/1"
    page = lambda price: f"<h1>Huis</h1><b>€ {price}</b>" + " " * 1000
    arrivals = [
        ((2, "b", url, 1, 1, 200, None, page(100), dt.datetime(2026, 9, 2)), [100.0]),
        ((1, "b", url, 1, 1, 429, None, "busy", dt.datetime(2026, 9, 1)), []),
        ((3, "b", url, 1, 2, 200, None, page(200), dt.datetime(2026, 9, 3)), [200.0]),
    ]
    for row, prices in arrivals:
        spark.createDataFrame([row], DETAIL_FETCHES).write.mode("append").parquet(os.path.join(root, "detail_fetches.parquet"))
        ledger = streaming.incremental_ingest(spark, root, out_dir=out)
        assert [r.price for r in spark.read.parquet(os.path.join(out, "listings")).collect()] == prices
        assert ledger.count() == len(prices)


@pytest.mark.parametrize("job, name", [
    ("stream_dedup_listing_lines", "listing_lines"),
    ("stream_discovered_urls", "search_fetches"),
    ("stream_fetch_outcomes", "detail_fetches"),
    ("incremental_ingest", "detail_fetches"),
])
def test_small_files_share_a_batch(spark, tables, job, name):
    root, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    _split(tables, name, 5, os.path.join(root, f"{name}.parquet"))
    assert getattr(streaming, job)(spark, root, out_dir=out).count() > 0
    assert [d for d in os.listdir(os.path.join(out, "changes")) if d.startswith("batch=")] == ["batch=0"]
