"""Market value of flats, learnt from all listings but a held-out fifth.

The logarithm of the price is a linear function of a flat's parameters, of which the usual
price per square metre in its locality matters most.  Fitting with Huber's loss keeps
absurd prices from bending it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import locality
from prodlens.operators.relational import attach_scalars
from prodlens.plans.flats import fixed_ceiling
from prodlens.sources import read_table, run_folder

SMOOTHING = 20  # listings of the average locality that each one is mixed with


def _parameters() -> dict[str, Column]:
    """What a listing tells besides its price, on scales that suit a linear model."""
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    plain = ["rooms", "balcony", "is_apartment", "studio", "open_plan", "parks_around3000", "ponds_around3000", "total_images"]
    logs = ["total_area", "living_area", "kitchen_area", "floors_total", "airports_nearest", "city_centers_nearest", "parks_nearest", "ponds_nearest"]
    return {
        **{c: F.col(c).cast("double") for c in plain},
        **{c: log(c) for c in logs},
        "ceiling": fixed_ceiling(F.col("ceiling_height")),
        "first_floor": (F.col("floor") == 1).cast("double"),
        "last_floor": (F.col("floor") == F.col("floors_total")).cast("double"),
        "listed": F.unix_timestamp("first_day_exposition") / (365.25 * 86400),
        "centre_missing": F.col("city_centers_nearest").isNull().cast("double"),
    }


def estimate_values(ads: DataFrame, held_out: Column) -> DataFrame:
    """Every listing with ``est_price``, ``deviation`` and ``held_out``.

    Prices of held-out listings are never used.  A missing parameter counts as average, and
    estimates stay within the prices learnt from; without any of those they are 1.
    """
    parameters = _parameters()
    rows = ads.select(
        "listing_id", "last_price", held_out.alias("held_out"), locality("locality_name").alias("place"),
        *[c.alias(name) for name, c in parameters.items()],
    ).withColumn("known", F.when(~F.coalesce("held_out", F.lit(True)) & (F.col("last_price") > 0), F.log("last_price")))
    per_metre = F.col("known") - F.col("total_area")
    usual = rows.agg(
        F.avg(per_metre).alias("usual_level"), F.min("known").alias("least"), F.max("known").alias("most"),
        *[F.avg(c).alias(f"usual_{c}") for c in parameters],
    )
    places = rows.groupBy("place").agg(F.sum(per_metre).alias("total"), F.count(per_metre).alias("n")).withColumnRenamed("place", "at")
    level = (F.coalesce("total", F.lit(0.0)) + SMOOTHING * F.col("usual_level")) / (F.coalesce("n", F.lit(0)) + SMOOTHING)
    rows = attach_scalars(rows.join(places, F.col("place").eqNullSafe(F.col("at")), "left"), usual).select(
        "listing_id", "last_price", "held_out", "known", "least", "most", F.coalesce(level, F.lit(0.0)).alias("level"),
        *[F.coalesce(c, f"usual_{c}", F.lit(0.0)).alias(c) for c in parameters],
    )
    rows = VectorAssembler(inputCols=["level", *parameters], outputCol="features").transform(rows)
    learnt = rows.where("known is not null")
    if learnt.isEmpty():
        rows = rows.withColumn("est_price", F.lit(1.0))
    else:
        model = LinearRegression(labelCol="known", loss="huber", regParam=1e-4, maxIter=100).fit(learnt)
        rows = model.transform(rows).withColumn("est_price", F.exp(F.greatest("least", F.least("most", "prediction"))))
    return rows.select("listing_id", "last_price", "est_price", (F.col("last_price") / F.col("est_price") - 1).alias("deviation"), "held_out")


def flat_value_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated value of every listing and how far its price departs from it; the median
    error on held-out listings (ids divisible by 5) is written beside the estimates."""
    folder = run_folder(spark, "flat_value_estimates")
    values = estimate_values(read_table(spark, root, "flat_ads"), F.pmod("listing_id", F.lit(5)) == 0)
    values.write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    error = F.abs(F.col("est_price") - F.col("last_price")) / F.col("last_price")
    values.where("held_out and last_price > 0").agg(
        F.count("*").alias("listings"), F.percentile_approx(error, 0.5).alias("median_error")
    ).write.json(f"{folder}/held_out_error")
    return values
