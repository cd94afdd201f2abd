"""Strict JSON, whole pages, exact numbers and safe writes.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from proplake.functions import markup, values
from proplake.operators import listing_files
from proplake.operators.text_fields import epc_a
from proplake.sources.tables import read_table


def test_only_single_objects_are_listing_lines(spark):
    lines = {
        '{"price": 1}': True, ' {"price": 1} ': True, '{"price": 1, "price": 2}': True, '{"price": 1} trailing': False,
        '{"price": 1}{"price": 2}': False, '{"price": 1},{"price": 2}': False, '{"price": 1},0': False, '{"price": NaN}': False,
        '{"price": 1},0] junk': False, '{"price": 1} , 0.0 ]': False, '{"price": 1},"b":0} junk': False, '{"price": [{"x": 1},0]}': True,
        '[{"price": 1}]': False, '{"price": ': False, "": False, "null": False,
    }
    frame = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, file string, line string")
    good, bad = listing_files.scan_listing_lines(frame)
    assert sorted(r.line_id for r in good.collect()) == [i for i, ok in enumerate(lines.values()) if ok]
    assert bad.count() == sum(not ok for ok in lines.values())
    assert good.where("line_id = 2").first().price == 2


def test_pages_go_on_after_a_malformed_section():
    page = '<a href="/one">1</a><![foo[bar]]><a href="/two">2</a>'
    assert "/two" in str(markup.extract(page, ["links"]))


def test_blocks_with_nan_are_no_json():
    assert markup._json_type('{"@type": "House", "x": NaN}') is None
    assert markup._json_type('{"@type": "House", "x": 1}') == "House"


@pytest.mark.parametrize("value", [1.2345678901234567e-5, 1e20, -2.5e-10, 123456789012.5, 1e7, 0.1, 5.0, 1.7976931348623157e308, 5e-324])
def test_doubles_are_plain_and_exact(spark, value):
    text = spark.range(1).select(listing_files._plain_double(F.lit(value))).first()[0]
    assert float(text) == value and "E" not in text


def test_no_break_spaces_count_as_white_space(spark):
    row = spark.createDataFrame([("PEB B", " 12.5 ")], "a string, b string").select(epc_a(F.col("a"), F.col("a")), values.decimal_text(F.col("b"))).first()
    assert tuple(row) == ("B", 12.5)
