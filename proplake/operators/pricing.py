"""A model of sale prices: what a listing should cost by its other fields.

The logarithm of the price is a linear function of the home's size, kind, place
and condition.  Fitting one takes a single pass over the listings, whatever
their number, as only sums over pairs of features leave the tasks.  Prices that
can't be meant (a digit too many, placeholders) would bend the model, so it is
fitted twice, the second time without those far from the first fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fields as numbers: the column, limits that keep a slip of the pen from ruling a prediction, and whether its logarithm counts.
NUMBERS = {
    "living": ("living_area_m2", 10, 2_000, True),
    "plot": ("total_area_m2", 10, 100_000, True),
    "rooms": ("bedrooms", 0, 10, False),
    "baths": ("bathrooms", 0, 5, False),
    "sides": ("facades", 1, 4, False),
    "built": ("building_year", 1850, 2030, False),
    "garage": ("has_garage", 0, 1, False),
    "garden": ("has_garden", 0, 1, False),
    "terrace": ("has_terrace", 0, 1, False),
    "elevator": ("has_elevator", 0, 1, False),
}
#: Fields as categories; the first two digits of a postal code stand for the place.
CATEGORIES = {
    "kind": "property_type",
    "subtype": "property_subtype",
    "energy": "epc_score",
    "state": "state_of_the_building",
    "place": "postal_code div 100",
}
#: Differences of logarithms beyond this, a factor of 2.7, count as slips.
FAR = 1.0
#: What a home costs when there is no other to learn from.
UNKNOWN_PRICE = 100_000.0


def sales(listings: DataFrame) -> DataFrame:
    """The listings for sale with a price that is finite and above 0."""
    return listings.filter("price_type = 'sell' and price > 0 and price < double('infinity')")


def features() -> Pipeline:
    """From listings to ``features``.  A field that is missing counts as 0 and has a mark of its own."""
    columns = []
    for name, (column, least, most, log) in NUMBERS.items():
        value = f"least(greatest(cast({column} as double), {least}), {most})"
        columns.append(f"if({column} is null or isnan({column}), 0, {f'ln({value})' if log else value}) as {name}")
        columns.append(f"int({column} is null or isnan({column})) as no_{name}")
    columns += [f"coalesce(nullif(string({column}), ''), '?') as {name}" for name, column in CATEGORIES.items()]
    names, coded = list(CATEGORIES), [f"{name}_code" for name in CATEGORIES]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        StringIndexer(inputCols=names, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=coded, outputCols=[f"{name}_is" for name in names], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *(f"no_{name}" for name in NUMBERS), *(f"{name}_is" for name in names)], outputCol="features"),
    ])


def fit(rows: DataFrame) -> Transformer:
    """A model of ``log_price`` by ``features``."""
    line = LinearRegression(labelCol="log_price", predictionCol="log_prediction", regParam=1e-4, solver="normal")
    first = line.fit(rows)
    near = first.transform(rows).filter(F.abs(F.col("log_price") - F.col("log_prediction")) <= FAR).select(rows.columns)
    return first if near.isEmpty() else line.fit(near)


def predicted_price(model: Transformer, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_price``, finite and above 0, in cents."""
    within = F.least(F.greatest(F.col("log_prediction"), F.lit(0.0)), F.lit(20.0))
    return model.transform(rows).withColumn("predicted_price", F.round(F.exp(within), 2))


def price_of_others(prepared: DataFrame, folds: int) -> DataFrame:
    """listing_id, price and predicted_price of each sale, from a model of the
    other folds: no price has a part in its own prediction.  ``prepared`` holds
    listing_id, price, log_price, fold and features."""
    sizes = dict(prepared.groupBy("fold").count().collect())
    out = None
    for fold, size in sorted(sizes.items()):
        own = prepared.filter(F.col("fold") == fold)
        if size == sum(sizes.values()):  # nothing else to learn from
            part = own.withColumn("predicted_price", F.lit(UNKNOWN_PRICE))
        else:
            part = predicted_price(fit(prepared.filter(F.col("fold") != fold)), own)
        part = part.select("listing_id", "price", "predicted_price")
        out = part if out is None else out.union(part)
    return prepared.select("listing_id", "price", F.lit(UNKNOWN_PRICE).alias("predicted_price")) if out is None else out


def prepare(listings: DataFrame, coder: PipelineModel, folds: int) -> DataFrame:
    """The columns that models are fitted on.  The fold depends on the listing's id alone."""
    return coder.transform(listings).select(
        "listing_id", "price", F.log("price").alias("log_price"), F.pmod(F.xxhash64("listing_id"), F.lit(folds)).alias("fold"), "features")


def suspect_prices(listings: DataFrame, predicted: DataFrame) -> DataFrame:
    """``listings`` with ``suspect``: whether the price can't be meant, as it is
    not finite, 1 euro or less, or far from ``predicted_price``."""
    price = F.col("price")
    impossible = F.isnan(price) | (price <= 1) | (price == float("inf"))
    far = F.abs(F.log(price / F.col("predicted_price"))) > FAR
    joined = listings.join(predicted.select("listing_id", "predicted_price"), "listing_id", "left")
    return joined.withColumn("suspect", F.coalesce(impossible | far, F.lit(False))).select(*listings.columns, "suspect")


#: What may drive a price.
DRIVERS = ["living_area_m2", "total_area_m2", "bedrooms", "bathrooms", "facades", "building_year", "has_garage", "has_garden", "has_terrace", "has_elevator"]


def price_drivers(listings: DataFrame) -> DataFrame:
    """property_type, attribute, listings and rank_correlation: how steadily
    prices rise or fall with each attribute, by Spearman's coefficient.

    Listings are first counted per pair of values.  Ranks come from running
    totals over distinct values, whose number the precision of the attribute
    and of prices bounds, however many listings there are."""
    sold = sales(listings).filter("property_type is not null")
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).cast("double").alias("x")) for name in DRIVERS])
    group = ["property_type", "attribute"]
    counts = sold.select("property_type", "price", F.inline(values)).groupBy(*group, "x", "price").agg(F.count(F.lit(1)).alias("n"))
    known = counts.filter("x is not null and not isnan(x)")

    def ranks(column: str) -> DataFrame:
        own = known.groupBy(*group, column).agg(F.sum("n").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*group).orderBy(column))
        size = F.sum("_n").over(Window.partitionBy(*group))
        return own.select(*group, column, (upto - (F.col("_n") - 1) / 2 - (size + 1) / 2).alias(f"{column}_rank"))  # from the middle

    ranked = known.join(ranks("x"), [*group, "x"]).join(ranks("price"), [*group, "price"])
    total = lambda a, b: F.sum(F.col("n") * F.col(f"{a}_rank") * F.col(f"{b}_rank"))
    spread = F.sqrt(total("x", "x")) * F.sqrt(total("price", "price"))
    found = ranked.groupBy(*group).agg(
        F.sum("n").alias("listings"), F.when(spread > 0, F.least(F.greatest(total("x", "price") / spread, F.lit(-1.0)), F.lit(1.0))).alias("rank_correlation"))
    every = sold.select("property_type").distinct().select("property_type", F.explode(F.array(*map(F.lit, DRIVERS))).alias("attribute"))
    return every.join(found, group, "left").select(*group, F.coalesce("listings", F.lit(0)).alias("listings"), "rank_correlation")
