"""The price model on made-up homes whose prices follow a known rule."""

import math
import random

import pandas as pd
import pytest

from proplake import jobs
from proplake.schema import CLEAN_LISTINGS

NAMES = CLEAN_LISTINGS.names


def homes(n):
    draw = random.Random(8)
    out = []
    for i in range(n):
        size, place, energy = draw.uniform(40, 300), draw.choice([1000, 4000, 9000]), draw.choice("ABCDEFG")
        price = 3000 * size * {1000: 1.5, 4000: 0.7, 9000: 1.0}[place] * (1 - 0.05 * "ABCDEFG".index(energy)) * math.exp(draw.gauss(0, 0.05))
        home = {"listing_id": i, "property_url": f"u{i}", "property_type": "House", "price": price, "price_type": "sell", "living_area_m2": size,
                "postal_code": place + draw.randrange(90), "epc_score": energy, "bedrooms": draw.choice([None, 2, 3])}
        out.append(home)
    for home in out[::40]:
        home["price"] *= 10  # a digit too many
    return out


def write(spark, rows, folder):
    spark.createDataFrame([tuple(row.get(name) for name in NAMES) for row in rows], CLEAN_LISTINGS).coalesce(1).write.parquet(f"{folder}/clean_listings.parquet")
    return folder


def test_prices_are_predicted_by_other_listings(spark, out_dir):
    rows = homes(400)
    odd = [{"price": 5e5}, {"price": 1.0, "living_area_m2": math.nan, "epc_score": ""}, {"price": 2e5, "building_year": 99999, "living_area_m2": 1e300}]
    rows += [{"listing_id": 1000 + i, "property_url": "x", "price_type": "sell", **row} for i, row in enumerate(odd)]
    left_out = [{"price": 0.0}, {"price": None}, {"price": math.inf}, {"price": math.nan}, {"price": 900.0, "price_type": "rent"}, {"price": 1.0, "price_type": None}]
    rows += [{"listing_id": 2000 + i, "property_url": "x", "price_type": "sell", **row} for i, row in enumerate(left_out)]
    found = {r.listing_id: r for r in jobs.price_model(spark, write(spark, rows, f"{out_dir}/in"), f"{out_dir}/out").collect()}
    assert {i: r.price for i, r in found.items()} == {row["listing_id"]: row["price"] for row in rows[:403]}
    assert all(0 < r.predicted_price < math.inf for r in found.values())
    errors = sorted(abs(math.log(found[i].predicted_price / rows[i]["price"])) for i in range(400))
    assert errors[200] < 0.1

    rows[7]["price"] *= 3
    again = {r.listing_id: r for r in jobs.price_model(spark, write(spark, rows, f"{out_dir}/in2"), f"{out_dir}/out2").collect()}
    assert again[7].predicted_price == found[7].predicted_price and again[7].price == 3 * found[7].price

    new = [{"listing_id": 1, "property_url": "new", "property_type": "House", "living_area_m2": 100.0, "postal_code": 9000, "epc_score": "A"}, {"listing_id": 2, "property_url": "unknown", "property_type": "Castle"}]
    new = spark.read.schema(CLEAN_LISTINGS).parquet(write(spark, new, f"{out_dir}/new") + "/clean_listings.parquet")
    priced = {r.property_url: r.predicted_price for r in jobs.price_listings(new, f"{out_dir}/out/model").collect()}
    assert priced["new"] == pytest.approx(300_000, rel=0.1) and priced["unknown"] > 0


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_listings_have_predictions_too(spark, out_dir, n):
    found = jobs.price_model(spark, write(spark, homes(n), f"{out_dir}/in"), f"{out_dir}/out").collect()
    assert len(found) == n and all(r.predicted_price > 0 for r in found)


def test_prices_that_cannot_be_meant(spark, out_dir):
    rows = homes(400)
    placeholders = {500: 1.0, 501: 0.0, 502: -5.0, 503: math.inf, 504: math.nan, 505: 0.5}
    rows += [{**rows[1], "listing_id": i, "price": price} for i, price in placeholders.items()]
    rows += [{**rows[1], "listing_id": 600, "price": None}, {**rows[1], "listing_id": 601, "price_type": "rent", "price": 1.0}]
    found = {r.listing_id: r.suspect for r in jobs.suspect_prices(spark, write(spark, rows, f"{out_dir}/in"), f"{out_dir}/out").collect()}
    assert found == {i: i % 40 == 0 or i >= 500 for i in [*range(400), *placeholders]}
    assert spark.read.parquet(f"{out_dir}/out/cleaned").count() == 390


def test_price_drivers_equal_plain_rank_correlations(spark, out_dir):
    draw = random.Random(3)
    rows = [{"listing_id": i, "property_url": "u", "price_type": "sell", "property_type": kind, "price": float(draw.randrange(1, 30)), "bedrooms": draw.choice([None, 1, 2, 3]),
             "living_area_m2": draw.choice([math.nan, 50.5, 80.0]), "facades": 2, "has_garden": None if kind == "House" else i // 2 % 2} for i, kind in enumerate(["House", "Flat"] * 60)]
    rows += [{"listing_id": 999, "property_url": "u", "price_type": "sell", "property_type": "Castle", "price": 5.0, "bedrooms": 9}]
    rows += [{**rows[0], "property_type": None}, {**rows[0], "price": 0.0}, {**rows[0], "price_type": "rent"}]
    found = {(r.property_type, r.attribute): (r.listings, r.rank_correlation) for r in jobs.price_drivers(spark, write(spark, rows, out_dir)).collect()}
    assert len(found) == 3 * 10 and found["Castle", "bedrooms"] == (1, None) and found["House", "has_garden"] == (0, None) and found["Flat", "facades"] == (60, None)
    for kind, attribute in (("House", "bedrooms"), ("Flat", "living_area_m2"), ("Flat", "has_garden")):
        pairs = pd.DataFrame([(row.get(attribute), row["price"]) for row in rows[:120] if row["property_type"] == kind], dtype=float).dropna()
        assert found[kind, attribute] == (len(pairs), pytest.approx(pairs.rank().corr().iloc[0, 1], abs=1e-12))
