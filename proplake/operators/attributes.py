"""Page attributes: label/value rows -> mapped, typed, pivoted label columns.

Two shapes share one set of rules (``rule_value``):

* the long tables (``detail_rows`` .. ``pivot_attributes``) that audit each
  step on its own, and
* ``with_page_attributes``, which applies the same dictionary and typing rules to
  each page's attribute array in place, so the listing jobs pivot without a
  shuffle or a join back to the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake import lookups
from proplake.functions import values as V
from proplake.functions.markup import markup
from proplake.schema import LABEL_COLUMNS

_TYPES = dict(LABEL_COLUMNS)
_TYPES.update({"living_area_m2": "double", "bedrooms": "int", "bathrooms": "int", "building_year": "int"})


def label_dictionary(spark: SparkSession, labels_a=lookups.LABELS_A, labels_b=lookups.LABELS_B) -> DataFrame:
    """source, label, column_name, rule for both sites."""
    rows = [("a", l, c, r) for l, c, r in labels_a] + [("b", l, c, r) for l, c, r in labels_b]
    return spark.createDataFrame(rows, "source string, label string, column_name string, rule string")


def detail_rows(pages: DataFrame) -> DataFrame:
    """capture_id, pos, label, raw, has_p for site-A detail rows."""
    parsed = pages.withColumn("_m", markup(F.col("html"), ["rows"]))
    return (
        parsed.select("capture_id", F.col("_m.rows").alias("rows"))
        .dropDuplicates(["capture_id"])
        .select("capture_id", F.posexplode("rows").alias("pos", "r"))
        .select("capture_id", F.col("pos").cast("int").alias("pos"),
                F.col("r.label").alias("label"), F.col("r.raw").alias("raw"), F.col("r.has_p").alias("has_p"))
    )


def sibling_labels(pages: DataFrame, labels=tuple(l for l, _, _ in lookups.LABELS_B),
                   subtype_label: str = lookups.SUBTYPE_LABEL) -> DataFrame:
    """capture_id, pos, label, raw for site-B label/value pairs (subtype included)."""
    parsed = pages.withColumn("_m", markup(F.col("html"), ["siblings"], labels, subtype_label))
    return (
        parsed.select("capture_id", F.col("_m.siblings").alias("pairs"))
        .dropDuplicates(["capture_id"])
        .select("capture_id", F.posexplode("pairs").alias("pos", "r"))
        .select("capture_id", F.col("pos").cast("int").alias("pos"),
                F.col("r.label").alias("label"), F.col("r.raw").alias("raw"))
    )


def map_labels(rows_a: DataFrame, pairs_b: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Known (source, label) rows with their column and rule; others drop out.
    The dictionary is a few dozen rows, so it is broadcast."""
    a = rows_a.select("capture_id", "pos", F.lit("a").alias("source"), "label", "raw", "has_p")
    b = pairs_b.select("capture_id", "pos", F.lit("b").alias("source"), "label", "raw", F.lit(True).alias("has_p"))
    return (
        a.unionByName(b)
        .join(F.broadcast(dictionary), ["source", "label"], "inner")
        .select("capture_id", "pos", "source", "column_name", "rule", "raw", "has_p")
    )


def rule_value(source: Column, rule: Column, raw: Column,
               flag_true=lookups.FLAG_TRUE) -> Column:
    """struct(value_int, value_double, value_string, failed) for one raw value."""
    is_a = source == "a"
    flag_a = V.flag(raw, flag_true["a"])
    flag_b = V.flag(raw, flag_true["b"])
    value_int = (
        F.when(rule == "flag", F.when(is_a, flag_a).otherwise(flag_b))
        .when(rule == "int", F.when(is_a, V.strict_int(raw)).otherwise(V.digits_int(raw)))
    )
    value_double = F.when(rule == "first_number", V.first_number(raw))
    value_string = F.when(rule == "raw", raw)
    failed = (
        F.when(raw.isNull(), F.lit(False))
        .when((rule == "int") & is_a, V.strict_int_failed(raw))
        .when(rule == "first_number", V.first_number_failed(raw))
        .otherwise(F.lit(False))
    )
    return F.struct(
        value_int.cast("int").alias("value_int"),
        value_double.cast("double").alias("value_double"),
        value_string.cast("string").alias("value_string"),
        failed.alias("failed"),
    )


def type_attributes(mapped: DataFrame) -> DataFrame:
    """capture_id, pos, column_name, value_int, value_double, value_string, failed."""
    v = rule_value(F.col("source"), F.col("rule"), F.col("raw"))
    return mapped.select(
        "capture_id", "pos", "column_name",
        v["value_int"].alias("value_int"), v["value_double"].alias("value_double"),
        v["value_string"].alias("value_string"), v["failed"].alias("failed"),
    )


def _typed(column_name: str, v: Column) -> Column:
    t = _TYPES[column_name]
    t = t if isinstance(t, str) else t.simpleString()
    if t == "int":
        return v["value_int"]
    if t == "double":
        return v["value_double"]
    return v["value_string"]


def pivot_attributes(typed: DataFrame, columns=tuple(c for c, _ in LABEL_COLUMNS)) -> DataFrame:
    """One row per page: each label column takes the value of its highest-pos
    row, even when that value is NULL.  A hash aggregation with partial
    aggregation; ``max`` of struct(pos, value) picks the last row."""
    aggs = [
        F.max(F.when(F.col("column_name") == c, F.struct("pos", F.struct(
            "value_int", "value_double", "value_string").alias("v")))).alias(c)
        for c in columns
    ]
    grouped = typed.groupBy("capture_id").agg(*aggs)
    return grouped.select("capture_id", *[_typed(c, F.col(c)["v"]).alias(c) for c in columns])


# ---- in-row form used by the listing jobs -------------------------------------

def _dictionary_map(labels):
    flat = []
    for label, column, rule in labels:
        flat += [F.lit(label), F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))]
    return F.create_map(*flat)


def with_page_attributes(df: DataFrame, source: str, entries: str, labels, columns, out: str = "attrs") -> DataFrame:
    """Map, type and pivot each page's attribute array in place.

    ``entries`` names an array of struct(label, raw[, has_p]).  Adds struct
    ``out`` with one field per label column (the last row of that column on
    the page wins) and ``first_issue``: in document order, the first known
    label without a value element ('bad_markup') or value breaking its rule
    ('bad_number').  The typed array is built once, in its own projection."""
    dmap = _dictionary_map(labels)
    src = F.lit(source)
    has_p_field = source == "a"
    known = F.filter(
        F.transform(
            F.col(entries),
            lambda e: F.struct(
                F.try_element_at(dmap, e["label"]).alias("d"),
                e["raw"].alias("raw"),
                (e["has_p"] if has_p_field else F.lit(True)).alias("has_p"),
            ),
        ),
        lambda x: x["d"].isNotNull(),
    )
    typed = F.transform(
        known,
        lambda x: F.struct(
            x["d"]["column_name"].alias("column_name"), x["has_p"].alias("has_p"),
            rule_value(src, x["d"]["rule"], x["raw"]).alias("v"),
        ),
    )
    staged = df.withColumn("_typed", typed)
    t = F.col("_typed")
    issues = F.filter(
        F.transform(t, lambda x: F.when(~x["has_p"], F.lit("bad_markup")).when(x["v"]["failed"], F.lit("bad_number"))),
        lambda r: r.isNotNull(),
    )
    def last_of(c):
        return F.try_element_at(F.filter(t, lambda x: x["column_name"] == c), F.lit(-1))

    fields = [_typed(c, last_of(c)["v"]).alias(c) for c in columns]
    fields.append(F.try_element_at(issues, F.lit(1)).alias("first_issue"))
    return staged.withColumn(out, F.struct(*fields)).drop("_typed")
