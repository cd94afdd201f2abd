"""The appended listing files: typed reading, schema checks, profiling,
deduplication, summaries and the JSON-lines / CSV writers.

Each line is parsed once into a VARIANT; every rule (which JSON kinds a
column accepts, which lines are valid) is an expression on that value.
Deduplication is a hash aggregation of ``min(struct(line_id, ...))`` per key
group, so even a key group holding a large share of all lines is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proplake.functions import values as V
from proplake.functions.geo import province, region, round_half_even
from proplake.schema import LISTING_COLUMNS, LISTING_FIELDS

FILE_A = "properties_a.jsonl"
FILE_B = "properties_b.jsonl"
#: What a line must hold to end a list whose first item is an object and whose second is a number.
CLOSED_LIST = r"\}\s*,\s*[-+0-9.eE]+\s*\]"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed line) and ``valid`` (one JSON object and nothing else).

    The line is read as the first of two items of a list, as the parser alone
    would ignore what follows the object.  A line that may close that list
    itself must also fit into an object: no text can close both.  Of repeated
    keys the last counts."""
    V.last_of_repeated_keys(lines.sparkSession)
    fits = F.try_parse_json(F.concat(F.lit('{"a":'), F.col("line"), F.lit(',"b":0}'))).isNotNull()
    item = lambda i, kind: F.try_variant_get(F.col("_list"), f"$[{i}]", kind)
    listed = lines.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(",0]"))))
    alone = F.schema_of_variant(item(0, "variant")).startswith("OBJECT") & (item(1, "int") == 0) & item(2, "variant").isNull()
    closed = F.when(F.col("line").rlike(CLOSED_LIST), fits).otherwise(True)
    return listed.withColumn("valid", F.coalesce(alone & closed, F.lit(False))).withColumn("v", item(0, "variant")).drop("_list")


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key + "']"


def typed_value(v: Column, key: str, dtype) -> Column:
    """The listing-schema value of ``key``: int columns take JSON integers and
    integer strings, double columns JSON numbers and decimal strings, string
    columns JSON strings; anything else is NULL."""
    path = _path(key)
    kind = V.variant_kind(v, path)
    t = dtype.simpleString()
    if t == "int":
        return (
            F.when(kind == "int", F.try_variant_get(v, path, "bigint").try_cast("int"))
            .when(kind == "string", V.integer_text(F.try_variant_get(v, path, "string")))
        )
    if t == "double":
        return V.variant_double(v, path)
    return F.when(kind == "string", F.try_variant_get(v, path, "string"))


def with_leaves(parsed: DataFrame, keys=LISTING_COLUMNS) -> DataFrame:
    """Adds ``_l<i>`` (the VARIANT value of key i) and ``_k<i>`` (its kind) in
    two projections, so each key is looked up once and generated code stays
    small."""
    staged = parsed.withColumns({
        f"_l{i}": F.try_variant_get(F.col("v"), _path(k), "variant") for i, k in enumerate(keys)})
    return staged.withColumns({f"_k{i}": V.leaf_kind(F.col(f"_l{i}")) for i in range(len(keys))})


def leaf_typed(i: int, dtype) -> Column:
    leaf, kind = F.col(f"_l{i}"), F.col(f"_k{i}")
    t = dtype.simpleString()
    if t == "int":
        return V.leaf_int(leaf, kind)
    if t == "double":
        return V.leaf_double(leaf, kind)
    return V.leaf_string(leaf, kind)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with line_id, file, ``valid`` (one JSON object), its text if
    it is not valid, and the 34 typed columns."""
    return with_leaves(parse_lines(lines)).select(
        "line_id", "file", "valid", F.when(~F.col("valid"), F.col("line")).alias("line"),
        *[leaf_typed(i, t).alias(name) for i, (name, t) in enumerate(LISTING_FIELDS)],
    )


def split_lines(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listings, bad_lines): typed 34-column rows with line_id and file, and
    the lines that are not one JSON object."""
    return typed.filter("valid").drop("valid", "line"), typed.filter("not valid").select("line_id", "file", "line")


def scan_listing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The listings and the bad lines of the appended files."""
    return split_lines(typed_lines(lines))


def conform_schema(lines: DataFrame) -> DataFrame:
    """line_id, file, conforms, missing_keys, extra_keys."""
    parsed = parse_lines(lines)
    keys = F.json_object_keys(F.col("line"))
    schema_keys = F.array(*[F.lit(k) for k in LISTING_COLUMNS])
    missing = F.filter(schema_keys, lambda k: ~F.array_contains(keys, k))
    extra = F.array_sort(F.filter(F.array_distinct(keys), lambda k: ~F.array_contains(schema_keys, k)))
    empty = F.array().cast("array<string>")
    valid = F.col("valid")
    return parsed.select(
        "line_id", "file",
        F.when(valid, (F.size(missing) == 0) & (F.size(extra) == 0)).alias("conforms"),
        F.when(valid, missing).otherwise(empty).alias("missing_keys"),
        F.when(valid, extra).otherwise(empty).alias("extra_keys"),
    )


def listing_field_profile(lines: DataFrame) -> DataFrame:
    """Per file and schema key: lines, missing, nulls, numbers, strings,
    numeric_strings, other, bad_lines.  One aggregation per file (partially
    aggregated per task), then unpivoted."""
    parsed = with_leaves(parse_lines(lines))
    valid = F.col("valid")
    aggs = [F.count_if(valid).alias("lines"), F.count_if(~valid).alias("bad_lines")]
    for i, key in enumerate(LISTING_COLUMNS):
        kind = F.col(f"_k{i}")
        s = F.when(kind == "string", F.try_variant_get(F.col(f"_l{i}"), "$", "string"))
        aggs.append(F.struct(
            F.count_if(valid & (kind == "missing")).alias("missing"),
            F.count_if(valid & (kind == "null")).alias("nulls"),
            F.count_if(valid & kind.isin("int", "float")).alias("numbers"),
            F.count_if(valid & (kind == "string")).alias("strings"),
            F.count_if(valid & (kind == "string") & V.decimal_text(s).isNotNull()).alias("numeric_strings"),
            F.count_if(valid & kind.isin("boolean", "array", "object", "other")).alias("other"),
        ).alias(key))
    per_file = parsed.groupBy("file").agg(*aggs)
    fields = F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).alias("c")) for k in LISTING_COLUMNS])
    return per_file.select("file", "lines", "bad_lines", F.inline(fields)).select(
        "file", "field", "lines",
        *[F.col("c")[n].alias(n) for n in ("missing", "nulls", "numbers", "strings", "numeric_strings", "other")],
        "bad_lines",
    )


# ---- deduplication --------------------------------------------------------------

def dedup_keys(lat: Column, lon: Column, living: Column, total: Column, price: Column) -> list[Column]:
    """(latitude, longitude, area rounded to 0.1, price rounded to 1), half to
    even; area is the living area, else the total area."""
    return [
        lat.alias("_k_lat"),
        lon.alias("_k_lon"),
        round_half_even(F.coalesce(living, total), 1).alias("_k_area"),
        round_half_even(price, 0).alias("_k_price"),
    ]


def listing_numbers(lines: DataFrame, file: str = FILE_A) -> DataFrame:
    """Valid lines of one file with line_id, property_url and the numeric
    fields that key deduplication."""
    parsed = parse_lines(lines.filter(F.col("file") == file)).filter("valid")
    v = F.col("v")
    return parsed.select(
        "line_id",
        typed_value(v, "property_url", LISTING_FIELDS[-1][1]).alias("property_url"),
        V.variant_double(v, "$.latitude").alias("latitude"),
        V.variant_double(v, "$.longitude").alias("longitude"),
        V.variant_double(v, "$.living_area_m2").alias("living_area_m2"),
        V.variant_double(v, "$.total_area_m2").alias("total_area_m2"),
        V.variant_double(v, "$.price").alias("price"),
    )


DEDUP_COLUMNS = ["line_id", "property_url", "latitude", "longitude", "living_area_m2", "total_area_m2", "price"]


def keep_first_per_key(df: DataFrame, order_cols, value_cols, lat="latitude", lon="longitude",
                       living="living_area_m2", total="total_area_m2", price="price") -> DataFrame:
    """Keep, per dedup key group (NULL equals NULL), the row with the smallest
    ``order_cols``.  min(struct(order..., values...)) is combined map-side."""
    keyed = df.select(
        *dedup_keys(F.col(lat), F.col(lon), F.col(living), F.col(total), F.col(price)),
        F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols if c not in order_cols]).alias("_row"),
    )
    kept = keyed.groupBy("_k_lat", "_k_lon", "_k_area", "_k_price").agg(F.min("_row").alias("_row"))
    return kept.select("_row.*")


def dedup_export_listings(lines: DataFrame, file: str = FILE_A) -> DataFrame:
    nums = listing_numbers(lines, file)
    return keep_first_per_key(nums, ["line_id"], DEDUP_COLUMNS).select(*DEDUP_COLUMNS)


def relisted_properties(lines: DataFrame, file: str = FILE_A) -> DataFrame:
    """Every dropped line with the kept line of its key group.  The kept line
    per group is found by aggregation and joined back on the group key (a
    null-safe equi-join)."""
    nums = listing_numbers(lines, file).select(
        "line_id", "property_url",
        *dedup_keys(F.col("latitude"), F.col("longitude"), F.col("living_area_m2"),
                    F.col("total_area_m2"), F.col("price")))
    keys = ["_k_lat", "_k_lon", "_k_area", "_k_price"]
    kept = nums.groupBy(*keys).agg(F.min(F.struct("line_id", "property_url")).alias("k"))
    cond = [nums[k].eqNullSafe(kept[k]) for k in keys]
    joined = nums.join(kept, cond, "inner")
    return joined.filter(F.col("line_id") != F.col("k.line_id")).select(
        "line_id", "property_url",
        F.col("k.line_id").alias("kept_line_id"),
        F.col("k.property_url").alias("kept_property_url"),
        F.coalesce(F.col("property_url") == F.col("k.property_url"), F.lit(False)).alias("same_url"),
    )


def listings_by_province(lines: DataFrame, file: str = FILE_A) -> DataFrame:
    """Deduplicated site-A lines by region, province and property type."""
    kept = dedup_export_listings(lines, file).select("line_id")
    parsed = parse_lines(lines.filter(F.col("file") == file)).filter("valid")
    v = F.col("v")
    typed = parsed.select(
        "line_id",
        typed_value(v, "postal_code", dict(LISTING_FIELDS)["postal_code"]).alias("postal_code"),
        typed_value(v, "property_type", dict(LISTING_FIELDS)["property_type"]).alias("property_type"),
        typed_value(v, "price", dict(LISTING_FIELDS)["price"]).alias("price"),
    ).join(kept, "line_id", "left_semi")
    return typed.groupBy(
        region(F.col("postal_code")).alias("region"),
        province(F.col("postal_code")).alias("province"),
        "property_type",
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


# ---- writers ----------------------------------------------------------------

def listing_json_line(listing_cols=LISTING_COLUMNS) -> Column:
    """One JSON object with every schema key in order, NULL written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in listing_cols]), {"ignoreNullFields": "false"})


def csv_cells(df: DataFrame) -> DataFrame:
    """The 34 listing columns as CSV cell text: doubles in plain decimal
    without exponent (shortest text that reads back to the same value)."""
    doubles = [name for name, t in LISTING_FIELDS if t.simpleString() == "double"]
    # One function for all of them: written out for each, it outgrows a compiled method.
    texts = F.transform(F.array(*doubles), lambda x: F.when(x.isNotNull(), _plain_double(x)))
    return df.withColumn("_texts", texts).select(
        *[(F.col("_texts")[doubles.index(name)] if name in doubles else F.col(name).cast("string")).alias(name) for name, _ in LISTING_FIELDS])


def _plain_double(x: Column) -> Column:
    """Plain decimal text of a double: the shortest that reads back to the same
    value, with the point moved by what its exponent says."""
    s = x.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "0$", ""))
    power = part(4).try_cast("int")
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(part(1), F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power.isNull(), s).when(power < 0, small).otherwise(large)
