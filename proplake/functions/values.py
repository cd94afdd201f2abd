"""Typing rules for text and JSON values, as Spark column expressions.

Each rule returns a value column; the rules that can *fail* (and so reject a
listing) also have a ``*_failed`` companion that is true only for a non-NULL
input the rule refuses.  NULL input is never a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Optional white space (Unicode-aware, as the scrapers' string handling is),
# optional sign, ASCII digits, optional white space.
_STRICT_INT = r"(?U)^\s*[+-]?[0-9]+\s*$"
# A whole decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strict_int(c: Column) -> Column:
    """Text of optionally padded signed digits within 32 bits, else NULL."""
    digits = F.regexp_extract(c, r"[+-]?[0-9]+", 0)
    return F.when(c.rlike(_STRICT_INT), digits.try_cast("int"))


def strict_int_failed(c: Column) -> Column:
    return c.isNotNull() & strict_int(c).isNull()


def digits_int(c: Column) -> Column:
    """Every non-digit removed; no digit, or beyond 32 bits, gives NULL."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def first_number_text(c: Column) -> Column:
    """The first run of digits and dots, NULL when there is none."""
    return F.nullif(F.regexp_extract(c, r"[0-9.]+", 0), F.lit(""))


def last_of_repeated_keys(spark: SparkSession) -> None:
    """Have the session read JSON objects with repeated keys; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def first_number(c: Column) -> Column:
    return first_number_text(c).try_cast("double")


def first_number_failed(c: Column) -> Column:
    run = first_number_text(c)
    return run.isNotNull() & run.try_cast("double").isNull()


def flag(c: Column, true_values) -> Column:
    """1 when the text is exactly one of ``true_values``, 0 for any other text."""
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(c.isin(list(true_values)), 1).otherwise(0)
    )


def decimal_text(c: Column) -> Column:
    """A string that parses wholly as a decimal number, as a double; else NULL."""
    return F.when(c.rlike(_DECIMAL), F.regexp_replace(c, r"(?U)\s+", "").try_cast("double"))


def integer_text(c: Column) -> Column:
    """A string that parses wholly as an integer (32 bits), else NULL."""
    return strict_int(c)


# ---- JSON (VARIANT) leaves --------------------------------------------------

def variant_kind(v: Column, path: str) -> Column:
    """Kind of the JSON value at ``path``: 'missing', 'null', 'int', 'float',
    'string', 'boolean', 'object' or 'array'."""
    leaf = F.try_variant_get(v, path, "variant")
    schema = F.schema_of_variant(leaf)
    return (
        F.when(leaf.isNull(), F.lit("missing"))
        .when(F.is_variant_null(leaf), F.lit("null"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def variant_string(v: Column, path: str) -> Column:
    return F.when(variant_kind(v, path) == "string", F.try_variant_get(v, path, "string"))


def variant_double(v: Column, path: str) -> Column:
    """JSON number, or a string that is a whole decimal number; else NULL."""
    kind = variant_kind(v, path)
    return (
        F.when(kind.isin("int", "float"), F.try_variant_get(v, path, "double"))
        .when(kind == "string", decimal_text(F.try_variant_get(v, path, "string")))
    )


def variant_double_failed(v: Column, path: str) -> Column:
    """True when the value is present, not JSON null, and not a number."""
    kind = variant_kind(v, path)
    return ~kind.isin("missing", "null") & variant_double(v, path).isNull()


def variant_strict_int(v: Column, path: str) -> Column:
    """JSON integer, JSON float truncated toward zero, or strict-int text."""
    kind = variant_kind(v, path)
    return (
        F.when(kind == "int", F.try_variant_get(v, path, "bigint").try_cast("int"))
        .when(kind == "float", F.try_variant_get(v, path, "double").try_cast("int"))
        .when(kind == "string", strict_int(F.try_variant_get(v, path, "string")))
    )


def variant_strict_int_failed(v: Column, path: str) -> Column:
    kind = variant_kind(v, path)
    return ~kind.isin("missing", "null") & variant_strict_int(v, path).isNull()


# ---- JSON leaves already extracted as VARIANT columns ---------------------------

def leaf_kind(leaf: Column) -> Column:
    """Kind of an extracted VARIANT leaf (see ``variant_kind``)."""
    schema = F.schema_of_variant(leaf)
    return (
        F.when(leaf.isNull(), F.lit("missing"))
        .when(F.is_variant_null(leaf), F.lit("null"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def leaf_double(leaf: Column, kind: Column) -> Column:
    return (
        F.when(kind.isin("int", "float"), F.try_variant_get(leaf, "$", "double"))
        .when(kind == "string", decimal_text(F.try_variant_get(leaf, "$", "string")))
    )


def leaf_strict_int(leaf: Column, kind: Column) -> Column:
    return (
        F.when(kind == "int", F.try_variant_get(leaf, "$", "bigint").try_cast("int"))
        .when(kind == "float", F.try_variant_get(leaf, "$", "double").try_cast("int"))
        .when(kind == "string", strict_int(F.try_variant_get(leaf, "$", "string")))
    )


def leaf_int(leaf: Column, kind: Column) -> Column:
    return (
        F.when(kind == "int", F.try_variant_get(leaf, "$", "bigint").try_cast("int"))
        .when(kind == "string", integer_text(F.try_variant_get(leaf, "$", "string")))
    )


def leaf_string(leaf: Column, kind: Column) -> Column:
    return F.when(kind == "string", F.try_variant_get(leaf, "$", "string"))
