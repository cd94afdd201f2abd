"""Fields read from page text: headings, location lines, prices, energy class,
property type, and HTML entity decoding."""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proplake.functions import values as V
from proplake.functions.markup import markup

# Energy-class patterns: strict for site A, loose and case-insensitive for B.
EPC_A = r"(?U)(PEB|EPC)\s+([A-G][+]*)"
EPC_B = r"(?iU)EPC[- ]?(?:label|score)?\s*:?\s*([A-G][+]*)"
# First euro amount: the sign, at most one white-space character, then digits,
# dots and commas (European format).
PRICE = r"(?U)€\s?([0-9.,]+)"
# Trailing ", <4 digits> <town>..." removed from a location line.
LOCATION_TAIL = r"(?U),?\s*[0-9]{4}\s+\S+.*$"
LOCATION_CITY = r"(?U)[0-9]{4}\s+([A-Za-zÀ-ÿ\-\s]+)$"


def text_fields(pages: DataFrame) -> DataFrame:
    """capture_id, page_text, h1, location, meta_description, has_meta,
    has_meta_content (plus ``keep`` columns) from the markup pass."""
    parsed = pages.withColumn("_m", markup(F.col("html"), ["text"]))
    return parsed.select(
        "capture_id",
        *[F.col("_m")[f].alias(f) for f in
          ("page_text", "h1", "location", "meta_description", "has_meta", "has_meta_content")],
    ).dropDuplicates(["capture_id"])


def page_text_fields(pages: DataFrame) -> DataFrame:
    return text_fields(pages).select(
        "capture_id", "page_text", "h1", "location", "meta_description", "has_meta_content")


def price_from_text(text: Column) -> Column:
    """Asking price: the first euro amount, dots deleted, commas made dots."""
    run = F.regexp_extract(text, PRICE, 1)
    cleaned = F.replace(F.replace(run, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(PRICE), V.decimal_text(cleaned))


def location_parts(location: Column) -> Column:
    """struct(address, postal_code, city) from a location line."""
    t = F.regexp_replace(location, r"(?U)^\s+|\s+$", "")
    address = F.regexp_replace(t, LOCATION_TAIL, "")
    postal = F.when(location.rlike("[0-9]{4}"), F.regexp_extract(location, "([0-9]{4})", 1).try_cast("int"))
    city = F.when(t.rlike(LOCATION_CITY), F.regexp_extract(t, LOCATION_CITY, 1))
    return F.struct(address.alias("address"), postal.alias("postal_code"), city.alias("city"))


def epc_a(meta_description: Column, description: Column) -> Column:
    """Class of the first strict match in the meta tag, else in the description."""
    def grab(c):
        return F.when(c.rlike(EPC_A), F.regexp_extract(c, EPC_A, 2))
    return F.coalesce(grab(meta_description), grab(description))


def epc_b(page_text: Column) -> Column:
    return F.when(page_text.rlike(EPC_B), F.regexp_extract(page_text, EPC_B, 1))


def classify_type(h1: Column) -> Column:
    h = F.lower(h1)
    return (
        F.when(h1.isNull(), F.lit(None).cast("string"))
        .when(h.contains("appartement"), F.lit("Apartment"))
        .when(h.contains("huis") | h.contains("maison"), F.lit("House"))
        .otherwise(F.lit("Other"))
    )


@F.pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML5 character references decoded once (Spark SQL has no such function)."""
    return text.map(lambda s: _html.unescape(s) if isinstance(s, str) else None)


def url_postal_b(url: Column) -> Column:
    """Four digits before the first '-' of the segment after '/en/for-sale/'."""
    seg = F.regexp_extract(url, r"/en/for-sale/([^/]*)", 1)
    return F.when(seg.rlike(r"^[0-9]{4}-"), F.substring(seg, 1, 4).cast("int"))
