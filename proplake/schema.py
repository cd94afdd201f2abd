"""Schemas: the declared input tables and the 34-column listing record."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()

# The listing record, in output order.  property_url is the URL as discovered;
# property_id is the listing key (for site A the English form of the URL).
LISTING_FIELDS = [
    ("property_id", S),
    ("property_type", S),
    ("property_subtype", S),
    ("price", D),
    ("price_type", S),
    ("living_area_m2", D),
    ("bedrooms", I),
    ("bathrooms", I),
    ("address", S),
    ("postal_code", I),
    ("city", S),
    ("latitude", D),
    ("longitude", D),
    ("building_year", I),
    ("epc_score", S),
    ("region", S),
    ("province", S),
    ("nearby_city", S),
    ("km_from_nearby_city", D),
    ("is_nearby_city_prestigious", I),
    ("state_of_the_building", S),
    ("furnished", I),
    ("kitchen_equipped", S),
    ("has_garage", I),
    ("parking_count", I),
    ("facades", I),
    ("floors_total", I),
    ("floor_number", S),
    ("has_garden", I),
    ("garden_area_m2", D),
    ("has_terrace", I),
    ("total_area_m2", D),
    ("has_elevator", I),
    ("property_url", S),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LISTING_FIELDS])

# The 13 columns filled from page labels.
LABEL_COLUMNS = [
    ("state_of_the_building", S),
    ("furnished", I),
    ("kitchen_equipped", S),
    ("has_garage", I),
    ("parking_count", I),
    ("facades", I),
    ("floors_total", I),
    ("floor_number", S),
    ("has_garden", I),
    ("garden_area_m2", D),
    ("has_terrace", I),
    ("total_area_m2", D),
    ("has_elevator", I),
]

DETAIL_FETCHES = T.StructType([
    T.StructField("capture_id", L),
    T.StructField("source", S),
    T.StructField("url", S),
    T.StructField("seq", L),
    T.StructField("attempt", I),
    T.StructField("status", I),
    T.StructField("error", S),
    T.StructField("html", S),
    T.StructField("fetched_at", T.TimestampType()),
])

SEARCH_FETCHES = T.StructType([
    T.StructField("capture_id", L),
    T.StructField("source", S),
    T.StructField("crawl_id", L),
    T.StructField("url", S),
    T.StructField("status", I),
    T.StructField("error", S),
    T.StructField("html", S),
    T.StructField("fetched_at", T.TimestampType()),
])

LISTING_LINES = T.StructType([
    T.StructField("line_id", L),
    T.StructField("file", S),
    T.StructField("line", S),
])

COMPLETED_URLS = T.StructType([T.StructField("url", S), T.StructField("file", S)])
DEAD_LETTERS = T.StructType([T.StructField("line", S), T.StructField("file", S)])

CLEAN_LISTINGS = T.StructType([
    T.StructField("listing_id", L),
    T.StructField("property_url", S),
    T.StructField("property_type", S),
    T.StructField("property_subtype", S),
    T.StructField("price", D),
    T.StructField("price_type", S),
    T.StructField("living_area_m2", D),
    T.StructField("total_area_m2", D),
    T.StructField("bedrooms", I),
    T.StructField("bathrooms", I),
    T.StructField("facades", I),
    T.StructField("building_year", I),
    T.StructField("postal_code", I),
    T.StructField("city", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("epc_score", S),
    T.StructField("state_of_the_building", S),
    T.StructField("has_garage", I),
    T.StructField("has_garden", I),
    T.StructField("has_terrace", I),
    T.StructField("has_elevator", I),
])

TABLES = {
    "clean_listings": CLEAN_LISTINGS,
    "detail_fetches": DETAIL_FETCHES,
    "fetch_deliveries": DETAIL_FETCHES,
    "search_fetches": SEARCH_FETCHES,
    "listing_lines": LISTING_LINES,
    "completed_urls": COMPLETED_URLS,
    "dead_letters": DEAD_LETTERS,
}

REJECTS = T.StructType([
    T.StructField("source", S),
    T.StructField("url", S),
    T.StructField("reason", S),
    T.StructField("detail", S),
])
