"""Typing, text and geography rules on small made-up inputs, odd values included."""

from pyspark.sql import functions as F

from proplake.functions.geo import province, region, with_nearest_city
from proplake.operators.attributes import rule_value
from proplake.operators.text_fields import classify_type, decode_entities, epc_a, epc_b, location_parts, price_from_text


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strict_int_site_a(spark):
    got = [r for r in _one(spark, [" 3 ", "3.0", "-2", "abc", None, "99999999999"],
                           lambda x: rule_value(F.lit("a"), F.lit("int"), x))]
    assert [(g.value_int, g.failed) for g in got] == [
        (3, False), (None, True), (-2, False), (None, True), (None, False), (None, True)]


def test_digits_only_int_site_b(spark):
    got = _one(spark, ["1.234", "-1", "2 + 1", "Ja", None], lambda x: rule_value(F.lit("b"), F.lit("int"), x))
    assert [(g.value_int, g.failed) for g in got] == [(1234, False), (1, False), (21, False), (None, False),
                                                     (None, False)]


def test_first_number(spark):
    got = _one(spark, ["120 m²", "1.250 m²", "85,5", "n/a", "ca. 120", "50 m²"],
               lambda x: rule_value(F.lit("a"), F.lit("first_number"), x))
    assert [(g.value_double, g.failed) for g in got] == [
        (120.0, False), (1.25, False), (85.0, False), (None, False), (None, True), (50.0, False)]


def test_flags(spark):
    a = _one(spark, ["Yes", "yes", "Ja", None], lambda x: rule_value(F.lit("a"), F.lit("flag"), x))
    b = _one(spark, ["Ja", "Yes", "Nee", "2"], lambda x: rule_value(F.lit("b"), F.lit("flag"), x))
    assert [g.value_int for g in a] == [1, 0, 0, None]
    assert [g.value_int for g in b] == [1, 1, 0, 0]


def test_price(spark):
    got = _one(spark, ["€ 250.000,50", "€250,000", "€1,250,000", "250.000 €", "Kosten € 50 prijs € 300.000",
                       "€ 250.000", "op aanvraag"], price_from_text)
    assert got == [250000.5, 250.0, None, None, 50.0, 250000.0, None]


def test_location(spark):
    got = _one(spark, ["Kerkstraat 12, 2900 Schoten", "Steenweg 1234, 1180 Ukkel",
                       "Dorp 1, 2960 Sint-Job-in-'t-Goor", "4000 Liège"], location_parts)
    assert [tuple(g) for g in got] == [
        ("Kerkstraat 12", 2900, "Schoten"), ("Steenweg 1234", 1234, "Ukkel"),
        ("Dorp 1", 2960, None), ("", 4000, "Liège")]


def test_epc(spark):
    a = _one(spark, ["PEB A++", "epc b", "EPC: B", None], lambda x: epc_a(x, F.lit(None).cast("string")))
    b = _one(spark, ["EPC-label: B", "EPC certificate", "geen label"], epc_b)
    assert a == ["A++", None, None, None]
    assert b == ["B", "c", None]


def test_classify_type(spark):
    got = _one(spark, ["Appartement in herenhuis", "House for sale", "Maison à vendre", None], classify_type)
    assert got == ["Apartment", "Other", "House", None]


def test_decode_entities(spark):
    got = _one(spark, ["&amp;amp;", "&#xE9;", "Rue de l&#39;Exemple 4", "plain"], decode_entities)
    assert got == ["&amp;", "é", "Rue de l'Exemple 4", "plain"]


def test_postal_bands(spark):
    codes = [1000, 1299, 1300, 1500, 3499, 3500, 5689, 5690, 5999, 6600, 7999, 0, 12345]
    df = spark.createDataFrame([(c,) for c in codes], "pc int")
    rows = df.select(region(F.col("pc")), province(F.col("pc"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Brussels", "Brussels Capital Region"), ("Brussels", "Brussels Capital Region"),
        ("Wallonia", "Walloon Brabant"), ("Flanders", "Flemish Brabant"), ("Flanders", "Flemish Brabant"),
        ("Flanders", "Limburg"), ("Wallonia", "Namur"), ("Wallonia", None), ("Wallonia", None),
        ("Wallonia", "Luxembourg"), ("Wallonia", "Hainaut"), ("Flanders", None), ("Flanders", None)]


def test_nearest_city(spark):
    pts = [(50.7167, 4.425), (50.6717, 4.40), (50.6710, 4.40), (50.72, 6.03), (0.0, 0.0), (None, 4.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rows = with_nearest_city(df, "lat", "lon", "n").select("n.*").collect()
    assert [tuple(r) if r[0] is not None else None for r in rows] == [
        ("Waterloo", 1.8, 1), ("Waterloo", 5.0, 1), ("Bruxelles", 20.2, 0), ("Aachen", 7.2, 0),
        ("Reims", 5490.8, 0), None]
