"""Listing fields of both sites' pages in one pass, so that each file is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proplake.operators.attempts import classified
from proplake.plans.site_a import parsed_page_a, with_listing_a
from proplake.plans.site_b import parsed_page_b, with_listing_b


def attempts_with_pages(captures: DataFrame) -> DataFrame:
    """The fetch attempts of both sites with their class and ``page``: what an
    acceptable page gives by the rules of its site."""
    rows = classified(captures.filter(F.col("source").isin("a", "b")))
    of = {s: F.when(F.col("source") == s, F.col("html")) for s in "ab"}
    rows = rows.withColumns({"_a": parsed_page_a(of["a"]), "_b": parsed_page_b(of["b"])}).drop("html")
    rows = with_listing_b(with_listing_a(rows, "_a", "_page_a"), "_b", "_page_b")
    page = F.when(F.col("source") == "a", F.col("_page_a")).otherwise(F.col("_page_b"))
    return rows.withColumn("page", page).drop("_page_a", "_page_b")
