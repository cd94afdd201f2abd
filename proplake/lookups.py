"""Lookup data shared by the jobs: label dictionaries, postal bands, cities,
search facets and banned categories.  Every value here is a default; the jobs
take them as arguments so a site change needs no code change."""

from __future__ import annotations

# Hosts of the two listing sites.
HOST_A = "https://www.huizen-a.example"
HOST_B = "https://www.woning-b.example"

# Label dictionaries: (page label, listing column, typing rule).
# Site A labels come from English detail rows, site B labels from Dutch pages.
LABELS_A = [
    ("State of the property", "state_of_the_building", "raw"),
    ("Furnished", "furnished", "flag"),
    ("Kitchen equipment", "kitchen_equipped", "raw"),
    ("Garage", "has_garage", "flag"),
    ("Number of garages", "parking_count", "int"),
    ("Number of facades", "facades", "int"),
    ("Number of floors", "floors_total", "int"),
    ("Floor of appartment", "floor_number", "raw"),
    ("Garden", "has_garden", "flag"),
    ("Surface garden", "garden_area_m2", "first_number"),
    ("Terrace", "has_terrace", "flag"),
    ("Total land surface", "total_area_m2", "first_number"),
    ("Elevator", "has_elevator", "flag"),
]

LABELS_B = [
    ("Staat van het gebouw", "state_of_the_building", "raw"),
    ("Gemeubeld", "furnished", "flag"),
    ("Keuken", "kitchen_equipped", "raw"),
    ("Garage", "has_garage", "flag"),
    ("Parking", "parking_count", "int"),
    ("Aantal gevels", "facades", "int"),
    ("Aantal verdiepingen", "floors_total", "int"),
    ("Verdieping", "floor_number", "raw"),
    ("Tuin", "has_garden", "flag"),
    ("Oppervlakte tuin", "garden_area_m2", "first_number"),
    ("Terras", "has_terrace", "flag"),
    ("Perceeloppervlakte", "total_area_m2", "first_number"),
    ("Lift", "has_elevator", "flag"),
    ("Bewoonbare oppervlakte", "living_area_m2", "first_number"),
    ("Aantal slaapkamers", "bedrooms", "int"),
    ("Aantal badkamers", "bathrooms", "int"),
    ("Bouwjaar", "building_year", "int"),
]

# Flag values that mean "yes", per site.
FLAG_TRUE = {"a": ["Yes"], "b": ["Ja", "Yes"]}

# The label whose value on site-B pages is the property subtype.
SUBTYPE_LABEL = "Subtype"

# Postal bands, inclusive: (low, high, province, region).  Codes 5690-5999 belong
# to Wallonia without a province; any other code outside the bands is Flanders.
POSTAL_BANDS = [
    (1000, 1299, "Brussels Capital Region", "Brussels"),
    (1300, 1499, "Walloon Brabant", "Wallonia"),
    (1500, 1999, "Flemish Brabant", "Flanders"),
    (2000, 2999, "Antwerp", "Flanders"),
    (3000, 3499, "Flemish Brabant", "Flanders"),
    (3500, 3999, "Limburg", "Flanders"),
    (4000, 4999, "Liège", "Wallonia"),
    (5000, 5689, "Namur", "Wallonia"),
    (5690, 5999, None, "Wallonia"),
    (6000, 6599, "Hainaut", "Wallonia"),
    (6600, 6999, "Luxembourg", "Wallonia"),
    (7000, 7999, "Hainaut", "Wallonia"),
    (8000, 8999, "West Flanders", "Flanders"),
    (9000, 9999, "East Flanders", "Flanders"),
]
DEFAULT_REGION = "Flanders"

# Reference cities for the nearest-city enrichment: (ord, city, lat, lon, prestigious).
# ord breaks ties between equal rounded distances.
CITIES = [
    (0, "Antwerpen", 51.2194, 4.4025, 0),
    (1, "Bruxelles", 50.8503, 4.3517, 0),
    (2, "Gent", 51.0543, 3.7174, 0),
    (3, "Charleroi", 50.4108, 4.4446, 0),
    (4, "Liège", 50.6326, 5.5797, 0),
    (5, "Bruges", 51.2093, 3.2247, 0),
    (6, "Namur", 50.4669, 4.8675, 0),
    (7, "Louvain", 50.8798, 4.7005, 0),
    (8, "Mons", 50.4542, 3.9523, 0),
    (9, "Alost", 50.9378, 4.0397, 0),
    (10, "Malines", 51.0259, 4.4775, 0),
    (11, "La Louvière", 50.4796, 4.1888, 0),
    (12, "Kortrijk", 50.8278, 3.2649, 0),
    (13, "Hasselt", 50.9307, 5.3325, 0),
    (14, "Sint-Niklaas", 51.1654, 4.1429, 0),
    (15, "Ostende", 51.2154, 2.9286, 0),
    (16, "Tournai", 50.6064, 3.3886, 0),
    (17, "Genk", 50.9656, 5.4986, 0),
    (18, "Roeselare", 50.9456, 3.1222, 0),
    (19, "Mouscron", 50.7434, 3.2128, 0),
    (20, "Verviers", 50.5891, 5.8631, 0),
    (21, "Turnhout", 51.3225, 4.9447, 0),
    (22, "Dendermonde", 51.0289, 4.1011, 0),
    (23, "Sint-Truiden", 50.8175, 5.1881, 0),
    (24, "Lokeren", 51.1058, 3.9925, 0),
    (25, "Geel", 51.1644, 4.9914, 0),
    (26, "Waregem", 50.8917, 3.4267, 0),
    (27, "Arlon", 49.6833, 5.8167, 0),
    (28, "De Panne", 51.0989, 2.5928, 1),
    (29, "Knokke-Heist", 51.3500, 3.2833, 1),
    (30, "Waterloo", 50.7167, 4.4000, 1),
    (31, "Lasne", 50.7167, 4.4500, 1),
    (32, "Rhode-Saint-Genèse", 50.7500, 4.3667, 1),
    (33, "Tervuren", 50.8264, 4.5169, 1),
    (34, "Overijse", 50.7714, 4.5333, 1),
    (35, "Uccle", 50.8014, 4.3378, 1),
    (36, "Lille", 50.6322, 3.0573, 0),
    (37, "Dunkerque", 51.0344, 2.3768, 0),
    (38, "Reims", 49.2583, 4.0317, 0),
    (39, "Luxembourg", 49.6116, 6.1319, 0),
    (40, "Maastricht", 50.8514, 5.6910, 0),
    (41, "Eindhoven", 51.4416, 5.4697, 0),
    (42, "Breda", 51.5719, 4.7683, 0),
    (43, "Aachen", 50.7753, 6.0839, 0),
    (44, "Köln", 50.9375, 6.9603, 0),
]
EARTH_RADIUS_KM = 6371.0
PRESTIGE_RADIUS_KM = 5.0

# Site-A search facets: provinces in query order, and price bands (min, max);
# the last band has no upper bound.
PROVINCES_A = [
    "antwerp", "east-flanders", "west-flanders", "flemish-brabant", "limburg",
    "hainaut", "liege", "luxembourg", "namur", "walloon-brabant", "brussels",
]
PRICE_BANDS_A = [
    (0, 100000), (100000, 200000), (200000, 300000), (300000, 400000),
    (400000, 500000), (500000, 600000), (600000, 700000), (700000, 800000),
    (800000, None),
]
MAX_PAGES_A = 29

# Subtypes by property type, for the site-A grid that searches by subtype.
SUBTYPES_A = {
    "house": ["residence", "villa", "bungalow", "cottage", "chalet", "mansion", "master-house"],
    "apartment": ["apartment", "penthouse", "duplex", "studio", "ground-floor", "triplex"],
}
MAX_PAGES_SUBTYPE = 24

# Site-B search: property types in walk order, pages per type and URL target.
TYPES_B = ["house", "apartment"]
MAX_PAGES_B = 5
TARGET_B = 200

# Site-A listing categories (URL segment 5) that are out of scope.
BANNED_CATEGORIES = [
    "business-surface", "commercial-building", "development-site", "farming-site",
    "farmland", "garage", "green-zone", "industrial-building", "industrial-ground",
    "investment-property", "land", "office-space", "parking", "recreational-land",
    "student-flat", "to-parcel-out-site", "undetermined-property", "wood",
]
PROJECT_SEGMENT = "projectdetail"

# Fetch resolution.
MAX_ATTEMPTS = 5
MIN_BODY_CHARS = 1000
THROTTLE_STATUSES = [429, 503]
