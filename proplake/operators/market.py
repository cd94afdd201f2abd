"""The listings of both sites as one dataset, and what it says about prices.

Site B writes areas and counts as text (`120 m²`, `3 kamers`); in its lines,
text in those columns is read by the same rules as the labels of its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplake.functions import values as V
from proplake.functions.geo import province, region, with_nearest_city
from proplake.operators.listing_files import FILE_A, FILE_B, dedup_keys, leaf_typed, parse_lines, with_leaves
from proplake.schema import LISTING_COLUMNS, LISTING_FIELDS

#: How site B's text is read, by column.
NUMBERS_B = ["living_area_m2", "garden_area_m2", "total_area_m2"]
COUNTS_B = ["bedrooms", "bathrooms", "building_year", "parking_count", "facades", "floors_total"]


def typed_by_site(lines: DataFrame) -> DataFrame:
    """Every line of the two sites' files: line_id, file, source, ``valid``
    (one JSON object), its text if it is not valid, and the listing columns."""
    mine = with_leaves(parse_lines(lines.filter(F.col("file").isin(FILE_A, FILE_B))))
    place = {name: i for i, name in enumerate(LISTING_COLUMNS)}

    def text_b(name: str) -> Column:
        i = place[name]
        return F.when(F.col("file") == FILE_B, V.leaf_string(F.col(f"_l{i}"), F.col(f"_k{i}")))

    # One function for all columns of a rule: written out for each, they outgrow a compiled method.
    mine = mine.withColumns({
        "_numbers": F.transform(F.array(*map(text_b, NUMBERS_B)), V.first_number),
        "_counts": F.transform(F.array(*map(text_b, COUNTS_B)), V.digits_int),
    })
    read = {name: F.col("_numbers")[k] for k, name in enumerate(NUMBERS_B)} | {name: F.col("_counts")[k] for k, name in enumerate(COUNTS_B)}

    def value(name: str, dtype) -> Column:
        typed = leaf_typed(place[name], dtype)
        return F.when(text_b(name).isNotNull(), read[name]).otherwise(typed) if name in read else typed

    return mine.select(
        "line_id", "file", F.when(F.col("file") == FILE_A, "a").otherwise("b").alias("source"), "valid",
        F.when(~F.col("valid"), F.col("line")).alias("line"), *[value(name, dtype).alias(name) for name, dtype in LISTING_FIELDS])


def combined_listings(typed: DataFrame) -> DataFrame:
    """line_id, source and the listing columns of both sites without repeats.

    Of site A's lines with equal coordinates, area and price, and of site B's
    with an equal URL, the one with the smallest line_id stays; lines of site B
    without a URL all stay, and nothing merges across the sites.  Region,
    province and nearest city are worked out anew from postal code and place."""
    a = F.col("source") == "a"
    place = [F.when(a, key).alias(f"_k{i}") for i, key in enumerate(dedup_keys(*map(F.col, ("latitude", "longitude", "living_area_m2", "total_area_m2", "price"))))]
    url = F.when(~a, F.col("property_url")).alias("_url")
    alone = F.when(~a & F.col("property_url").isNull(), F.col("line_id")).alias("_alone")  # else all these would meet in one task
    columns = ["line_id", *LISTING_COLUMNS]
    first = F.min_by(F.struct(*columns), "line_id").alias("row")
    kept = typed.filter("valid").groupBy("source", *place, url, alone).agg(first).select("source", "row.*")
    placed = with_nearest_city(kept, "latitude", "longitude", "near")
    anew = {"region": region(F.col("postal_code")), "province": province(F.col("postal_code"))}
    anew |= {name: F.col("near")[name] for name in ("nearby_city", "km_from_nearby_city", "is_nearby_city_prestigious")}
    return placed.select("line_id", "source", *[anew.get(name, F.col(name)).alias(name) for name in LISTING_COLUMNS])


def cross_site_price_check(combined: DataFrame) -> DataFrame:
    """postal_code, property_type, listings_a, listings_b, median_price_a,
    median_price_b and price_ratio (b / a) where both sites sell.

    Medians are exact.  They are built from counts per price, which tasks
    combine before the shuffle, so a large group stays small."""
    sales = combined.filter("price_type = 'sell' and price is not null and postal_code is not null and property_type is not null")
    of = {s: F.when(F.col("source") == s, F.col("price")) for s in "ab"}
    groups = sales.groupBy("postal_code", "property_type").agg(
        *[F.count(price).alias(f"listings_{s}") for s, price in of.items()], *[F.median(price).alias(f"median_price_{s}") for s, price in of.items()]
    )
    ratio = F.when(F.col("median_price_a") != 0, F.col("median_price_b") / F.col("median_price_a"))
    return groups.filter("listings_a > 0 and listings_b > 0").withColumn("price_ratio", ratio)


def locate_listings(combined: DataFrame) -> DataFrame:
    """line_id, source, postal_code, place, ``estimated`` and nearest city.

    A listing without coordinates takes the median latitude and longitude of
    those with coordinates and its postal code; without any of these it has no
    place."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    middle = combined.filter(located & F.col("postal_code").isNotNull()).groupBy("postal_code").agg(
        F.median("latitude").alias("_lat"), F.median("longitude").alias("_lon"))
    placed = combined.join(middle, "postal_code", "left").select(
        "line_id", "source", "postal_code",
        F.when(located, F.col("latitude")).otherwise(F.col("_lat")).alias("latitude"),
        F.when(located, F.col("longitude")).otherwise(F.col("_lon")).alias("longitude"),
        F.when(located, False).when(F.col("_lat").isNotNull(), True).alias("estimated"),
    )
    return with_nearest_city(placed, "latitude", "longitude", "near").select(*placed.columns, "near.*")


# The same check stated as DuckDB SQL over the combined listings, for tests.
CROSS_SITE_PRICE_CHECK_SQL = """
SELECT postal_code, property_type,
       count(*) FILTER (source = 'a') AS listings_a, count(*) FILTER (source = 'b') AS listings_b,
       median(price) FILTER (source = 'a') AS median_price_a, median(price) FILTER (source = 'b') AS median_price_b,
       median(price) FILTER (source = 'b') / nullif(median(price) FILTER (source = 'a'), 0) AS price_ratio
FROM combined_listings
WHERE price_type = 'sell' AND price IS NOT NULL AND postal_code IS NOT NULL AND property_type IS NOT NULL
GROUP BY postal_code, property_type
HAVING listings_a > 0 AND listings_b > 0
"""
