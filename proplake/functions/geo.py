"""Geography: postal bands to region and province, and the nearest reference city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proplake import lookups


def region(postal_code: Column, bands=lookups.POSTAL_BANDS, default=lookups.DEFAULT_REGION) -> Column:
    """Region of a postal code; any non-NULL code outside the bands gets ``default``."""
    expr = None
    for lo, hi, _province, reg in bands:
        if reg == default:
            continue
        cond = postal_code.between(lo, hi)
        expr = F.when(cond, F.lit(reg)) if expr is None else expr.when(cond, F.lit(reg))
    expr = expr.when(postal_code.isNotNull(), F.lit(default))
    return expr


def province(postal_code: Column, bands=lookups.POSTAL_BANDS) -> Column:
    """Province of a postal code, NULL where no band names one."""
    expr = None
    for lo, hi, prov, _region in bands:
        if prov is None:
            continue
        cond = postal_code.between(lo, hi)
        expr = F.when(cond, F.lit(prov)) if expr is None else expr.when(cond, F.lit(prov))
    return expr


def round_half_even(x: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals on the double value."""
    scale = 10.0 ** digits
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def _cities_literal(cities):
    return F.array(*[
        F.struct(
            F.lit(int(o)).alias("ord"),
            F.lit(name).alias("city"),
            F.lit(float(lat)).alias("lat"),
            F.lit(float(lon)).alias("lon"),
            F.lit(int(p)).alias("prestigious"),
        )
        for o, name, lat, lon, p in cities
    ])


def nearest_city(lat: Column, lon: Column, cities=lookups.CITIES,
                 prestige_radius_km: float = lookups.PRESTIGE_RADIUS_KM,
                 radius_km: float = lookups.EARTH_RADIUS_KM) -> Column:
    """struct(nearby_city, km_from_nearby_city, is_nearby_city_prestigious).

    Haversine distance to each city, rounded half to even to 0.1 km *before*
    the minimum is taken; ties go to the lowest ``ord``.  A prestigious winner
    farther than ``prestige_radius_km`` gives way to the nearest non-prestigious
    city.  NULL coordinates give a NULL struct.  The city list is a literal
    array, so this is a per-row expression with no join or shuffle."""
    la1 = F.radians(lat)
    lo1 = F.radians(lon)

    def dist(c):
        la2 = F.radians(c["lat"])
        lo2 = F.radians(c["lon"])
        a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
        km = F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
        return F.struct(
            round_half_even(km, 1).alias("km"),
            c["ord"].alias("ord"),
            c["city"].alias("city"),
            c["prestigious"].alias("prestigious"),
        )

    scored = F.transform(_cities_literal(cities), dist)
    best = F.array_min(scored)
    plain = F.array_min(F.filter(scored, lambda x: x["prestigious"] == 0))
    win = F.when((best["prestigious"] == 1) & (best["km"] > prestige_radius_km), plain).otherwise(best)
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.struct(
            win["city"].alias("nearby_city"),
            win["km"].alias("km_from_nearby_city"),
            win["prestigious"].alias("is_nearby_city_prestigious"),
        ),
    )


def with_nearest_city(df, lat: str, lon: str, out: str = "near", cities=lookups.CITIES,
                      prestige_radius_km: float = lookups.PRESTIGE_RADIUS_KM,
                      radius_km: float = lookups.EARTH_RADIUS_KM):
    """``nearest_city`` as staged projections: the 45 distances are computed
    once per row, then the winner is picked from them."""
    la1 = F.radians(F.col(lat))
    lo1 = F.radians(F.col(lon))

    def dist(c):
        la2 = F.radians(c["lat"])
        lo2 = F.radians(c["lon"])
        a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
        km = F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
        return F.struct(round_half_even(km, 1).alias("km"), c["ord"].alias("ord"),
                        c["city"].alias("city"), c["prestigious"].alias("prestigious"))

    valid = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    staged = df.withColumn("_scored", F.when(valid, F.transform(_cities_literal(cities), dist)))
    staged = staged.withColumns({
        "_best": F.array_min("_scored"),
        "_plain": F.array_min(F.filter("_scored", lambda x: x["prestigious"] == 0)),
    })
    b = F.col("_best")
    win = F.when((b["prestigious"] == 1) & (b["km"] > prestige_radius_km), F.col("_plain")).otherwise(b)
    staged = staged.withColumn("_win", win)
    w = F.col("_win")
    return staged.withColumn(out, F.when(valid, F.struct(
        w["city"].alias("nearby_city"),
        w["km"].alias("km_from_nearby_city"),
        w["prestigious"].cast("int").alias("is_nearby_city_prestigious"),
    ))).drop("_scored", "_best", "_plain", "_win")
