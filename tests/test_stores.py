"""Reading the capture store and appending to the listing store.  All rows are made up for the tests."""

from proplake import jobs
from proplake.schema import DETAIL_FETCHES, LISTING_SCHEMA
from proplake.sources import sinks


def capture(i, source="a", attempt=1, status=200, error=None, html="<p>page</p>"):
    return (i, source, f"/en/detail/{i}", i, attempt, status, error, html, None)


SOUND = [capture(1), capture(2, "b"), capture(3, status=None, error="reset", html=None), capture(4, html="")]
FAULTY = {
    capture(11, error="reset"): "status_error_both_or_neither",
    capture(12, status=None, html=None): "status_error_both_or_neither",
    capture(13, html=None): "html_status_mismatch",
    capture(14, attempt=0): "bad_attempt",
    capture(15, attempt=None): "bad_attempt",
    capture(16, None): "bad_source",
    capture(17, "c"): "bad_source",
}


def test_each_sound_capture_once_and_faulty_ones_aside(spark, out_dir):
    rows = [*SOUND, *SOUND[:2], SOUND[0], *FAULTY, next(iter(FAULTY))]
    for store in ("detail_fetches", "fetch_deliveries"):
        spark.createDataFrame(rows, DETAIL_FETCHES).repartition(4).write.parquet(f"{out_dir}/{store}.parquet")
    found = jobs.scan_detail_fetches(spark, out_dir, f"{out_dir}/out")
    assert sorted(map(tuple, found.collect())) == SOUND
    aside = spark.read.parquet(f"{out_dir}/out/quarantine").collect()
    assert len(aside) == len(FAULTY) + 1 and {tuple(r)[:-1]: r.reason for r in aside} == FAULTY
    both = jobs.quarantined_detail_fetches(spark, out_dir).collect()
    assert {(r.store, tuple(r)[1:-1]): r.reason for r in both} == {(s, row): why for s in ("detail_fetches", "fetch_deliveries") for row, why in FAULTY.items()}
    assert len(both) == 2 * len(FAULTY)


def test_pages_are_not_shuffled_to_find_copies(spark, tables, out_dir):
    plan = jobs.scan_detail_fetches(spark, tables, out_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def listings(spark, *urls):
    rows = [(url, *[None] * 32, url) for url in urls]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_batches_are_appended_once(spark, out_dir):
    def append(*urls):
        lines = sinks.append_listing_lines(spark, listings(spark, *urls).repartition(2), f"{out_dir}/store", "f.jsonl", f"{out_dir}/log")
        return sorted(r.property_url for r in lines.collect())

    assert append("u1", "u2") == append("u2", "u1") == ["u1", "u2"]
    assert append("u2", "u3") == append("u1", "u2") == append() == ["u1", "u2", "u3"]
    assert sorted(r.value for r in spark.read.text(f"{out_dir}/log").collect()) == ["u1", "u2", "u3"]
    assert sorted(r.lines for r in sinks.committed_batches(spark, f"{out_dir}/store", "f.jsonl").collect()) == [0, 1, 2]
    assert sinks.stored_lines(spark, f"{out_dir}/store", "other.jsonl").count() == 0


def test_a_batch_cut_short_does_not_count(spark, out_dir):
    store = f"{out_dir}/store"
    first = sinks.append_listing_lines(spark, listings(spark, "u1"), store, "f.jsonl", f"{out_dir}/log")
    cut = listings(spark, "u2", "u3").select("property_url", sinks.listing_json_line().alias("line"))
    cut.limit(1).write.parquet(f"{store}/file=f.jsonl/batch=cut")  # as if the job had stopped here
    assert first.count() == sinks.stored_lines(spark, store, "f.jsonl").count() == 1
    again = sinks.append_listing_lines(spark, listings(spark, "u2", "u3"), store, "f.jsonl", f"{out_dir}/log")
    assert sorted(r.property_url for r in again.collect()) == ["u1", "u2", "u3"]


def test_exported_text_reads_back_unchanged(spark, out_dir):
    texts = [None, "", " padded ", 'a "b", c', "two\nlines", "back\\slash", '"']
    rows = [(f"u{i}", *[None] * 9, text, *[None] * 22, f"u{i}") for i, text in enumerate(texts)]
    sinks.export_csv(spark.createDataFrame(rows, LISTING_SCHEMA), f"{out_dir}/csv")
    found = {r.property_url: r for r in sinks.read_csv_strings(spark, f"{out_dir}/csv").collect()}
    assert [found[f"u{i}"].city for i in range(len(texts))] == texts and found["u0"].price is None
