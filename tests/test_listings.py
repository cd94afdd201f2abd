"""One listing of each site, worked out by hand in all columns.  The pages are made up for the tests."""

import json

from proplake import jobs
from proplake.schema import DETAIL_FETCHES, LISTING_COLUMNS

URL_A = "https://a.example/fr/detail/villa/for-sale/9000/gent/vbd1"
URL_B = "https://b.example/en/for-sale/2960-brecht/77"

PAGE_A = """<html><head><meta name="twitter:description" content="Villa, PEB B+">{blocks}</head><body>
<div class="data-row-wrapper">
<div><h4>State of the property</h4><p>Good</p></div><div><h4>Furnished</h4><p>No</p></div>
<div><h4>Kitchen equipment</h4><p>Super equipped</p></div><div><h4>Garage</h4><p>Yes</p></div>
<div><h4>Number of garages</h4><p> 2 </p></div><div><h4>Number of facades</h4><p>4</p></div>
<div><h4>Number of floors</h4><p>3</p></div><div><h4>Floor of appartment</h4><p>ground</p></div>
<div><h4>Garden</h4><p>Yes</p></div><div><h4>Surface garden</h4><p>350.5 m²</p></div>
<div><h4>Terrace</h4><p>yes</p></div><div><h4>Total land surface</h4><p>800 m²</p></div>
<div><h4>Elevator</h4><p>No</p></div><div><h4>Elevator</h4><p>Yes</p></div><div><h4>Swimming pool</h4><p>Yes</p></div>
</div></body></html>"""
BLOCKS_A = [
    {"@type": "Apartment", "numberOfRooms": 9},
    {"@type": "House", "numberOfRooms": 3, "numberOfBathroomsTotal": "2", "yearBuilt": 1998, "floorSize": {"value": "185.5"},
     "address": {"streetAddress": "Rue de l&#39;&amp;eacute;cole 5"}},
    {"@type": "RentAction", "price": 5}, {"@type": "SellAction", "price": "450000"},
    {"@type": "GeoCoordinates", "latitude": 51.05, "longitude": "3.72"},
]
LISTING_A = {
    "property_id": URL_A.replace("/fr/", "/en/"), "property_type": "House", "property_subtype": "villa", "price": 450000.0, "price_type": "sell",
    "living_area_m2": 185.5, "bedrooms": 3, "bathrooms": 2, "address": "Rue de l'&eacute;cole 5", "postal_code": 9000, "city": "gent",
    "latitude": 51.05, "longitude": 3.72, "building_year": 1998, "epc_score": "B+", "region": "Flanders", "province": "East Flanders",
    "nearby_city": "Gent", "km_from_nearby_city": 0.5, "is_nearby_city_prestigious": 0, "state_of_the_building": "Good", "furnished": 0,
    "kitchen_equipped": "Super equipped", "has_garage": 1, "parking_count": 2, "facades": 4, "floors_total": 3, "floor_number": "ground",
    "has_garden": 1, "garden_area_m2": 350.5, "has_terrace": 0, "total_area_m2": 800.0, "has_elevator": 1, "property_url": URL_A, "seq": 4,
}

PAGE_B = """<html><body><h1>Huis te koop</h1><a href="#location">Dorpsstraat 12, 2960 Sint-Job</a><b>€ 375.000,50</b><i>EPC-label: c</i>
<div><span>Subtype</span><span>Bungalow</span></div><div><span>Staat van het gebouw</span><span>Goed</span></div>
<div><span>Gemeubeld</span><span>Nee</span></div><div><span>Keuken</span><span>Ja</span></div><div><span>Garage</span><span>Yes</span></div>
<div><span>Parking</span><span>2 plaatsen</span></div><div><span>Aantal gevels</span><span>4</span></div>
<div><span>Aantal verdiepingen</span><span>geen</span></div><div><span>Tuin</span><span>Ja</span></div>
<div><span>Oppervlakte tuin</span><span>200 m²</span></div><div><span>Perceeloppervlakte</span><span>1.2.3</span></div>
<div><span>Bewoonbare oppervlakte</span><span>140 m²</span></div><div><span>Aantal slaapkamers</span><span>3 kamers</span></div>
<div><span>Aantal badkamers</span><span>1</span></div><div><span>Bouwjaar</span><span>1975</span></div></body></html>"""
LISTING_B = {
    "property_id": URL_B, "property_type": "House", "property_subtype": "Bungalow", "price": 375000.5, "price_type": "sell", "living_area_m2": 140.0,
    "bedrooms": 3, "bathrooms": 1, "address": "Dorpsstraat 12", "postal_code": 2960, "city": "Sint-Job", "building_year": 1975, "epc_score": "c",
    "region": "Flanders", "province": "Antwerp", "state_of_the_building": "Goed", "furnished": 0, "kitchen_equipped": "Ja", "has_garage": 1,
    "parking_count": 2, "facades": 4, "has_garden": 1, "garden_area_m2": 200.0, "property_url": URL_B, "seq": 6,
}


def store(spark, folder):
    """Pages of both sites behind failed and repeated attempts, and a URL that never answers."""
    scripts = "".join(f"<script type='application/ld+json'>{json.dumps(b)}</script>" for b in BLOCKS_A)
    page_a, page_b = PAGE_A.format(blocks=scripts) + " " * 1000, PAGE_B + " " * 1000
    rows = [
        (1, "a", URL_A, 4, 1, 503, None, "busy", None), (2, "a", URL_A, 4, 2, 200, None, page_a, None), (2, "a", URL_A, 4, 2, 200, None, page_a, None),
        (3, "a", URL_A, 4, 3, 200, None, "<html>" + " " * 1000, None), (4, "b", URL_B, 6, 1, 200, None, page_b, None),
        (5, "b", URL_B + "8", 7, 1, None, "reset", None, None), (6, "a", URL_A + "2", 8, 1, 429, None, "busy", None),
    ]
    spark.createDataFrame(rows, DETAIL_FETCHES).repartition(3).write.parquet(f"{folder}/detail_fetches.parquet")
    return folder


def test_a_listing_of_each_site_in_all_columns(spark, out_dir):
    tables = store(spark, f"{out_dir}/in")
    for job, expected in ((jobs.listings_structured, LISTING_A), (jobs.listings_from_text, LISTING_B)):
        (found,) = job(spark, tables, f"{out_dir}/{job.__name__}").collect()
        assert found.asDict() == dict.fromkeys(LISTING_COLUMNS) | expected
    rejects = spark.read.parquet(f"{out_dir}/listings_from_text/rejects").collect()
    assert [tuple(r) for r in rejects] == [("b", URL_B + "8", "no_data", "error")]


def test_fields_are_shuffled_instead_of_pages(spark, tables):
    for source in "ab":
        plan = jobs._routed(spark, tables, source)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == plan.count("Exchange hashpartitioning") == 1
        assert not any("html" in line for line in plan.splitlines() if "Aggregate(" in line)
