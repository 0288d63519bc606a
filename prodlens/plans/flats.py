"""Flat listings of a city and its suburbs: clean-up, typical flats, time to
sell, price factors, seasonality and price per square metre by place.

``flat_ads`` holds one row per listing.  Locality names differ in ё/е, spacing
and the kind of settlement; ceiling heights are sometimes entered ten times too
high; many parameters are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.text import SETTLEMENT_KINDS, locality, normalize_text
from prodlens.operators.explore import correlations, describe_columns, flag_outliers, histogram, missing_profile
from prodlens.operators.prep import fill_missing
from prodlens.operators.ranks import exact_quantiles, quantiles_of_columns
from prodlens.operators.relational import attach_scalars, for_each_name, top_k
from prodlens.sources import SCHEMAS, read_table, run_folder

CITY = "Ладомир"
CEILING_FIX_FROM = 20.0
HISTOGRAM_BINS = 50

_SQ = "regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
LOCALITY_NAME_SQL = (
    "regexp_replace(replace(replace(" + _SQ.format(c="locality_name") + ", 'ё', 'е'), 'Ё', 'Е'), '^("
    + "|".join(SETTLEMENT_KINDS) + ") ', '')"
)
_NORMALIZED_SQL = "replace(replace(lower(" + _SQ.format(c="locality_name") + "), 'ё', 'е'), 'Ё', 'Е')"
_CEILING_SQL = "CASE WHEN ceiling_height >= 20 THEN ceiling_height / 10 ELSE ceiling_height END"


def fixed_ceiling(c: Column) -> Column:
    """Ceiling heights entered ten times too high (>= 20 m) divided by 10."""
    return F.when(c >= CEILING_FIX_FROM, c / 10).otherwise(c)


def _ads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flat_ads")


def _with_locality(df: DataFrame) -> DataFrame:
    return df.withColumn("locality", locality("locality_name"))


def _ppm() -> Column:
    return F.try_divide(F.col("last_price"), F.col("total_area"))


# ---------------------------------------------------------------------------
# Clean-up
# ---------------------------------------------------------------------------

CLEAN_COLUMNS = [
    "listing_id", "locality", "last_price", "total_area", "price_per_m2", "rooms", "ceiling_height",
    "floor", "floors_total", "balcony", "is_apartment", "city_centers_nearest", "first_day_exposition",
    "days_exposition",
]


def clean_listings(ads: DataFrame) -> DataFrame:
    """Unified locality, fixed ceilings, missing balconies as 0 and apartment flags as
    false, and price per m²; every listing kept."""
    return _with_locality(ads).select(
        "listing_id", "locality", "last_price", "total_area", _ppm().alias("price_per_m2"), "rooms",
        fixed_ceiling(F.col("ceiling_height")).alias("ceiling_height"), "floor", "floors_total",
        F.coalesce("balcony", F.lit(0)).alias("balcony"),
        F.coalesce("is_apartment", F.lit(False)).alias("is_apartment"),
        "city_centers_nearest", "first_day_exposition", "days_exposition",
    )


def clean_flat_ads(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned listing table and return it."""
    folder = run_folder(spark, "clean_flat_ads")
    clean_listings(_ads(spark, root)).write.mode("overwrite").parquet(f"{folder}/listings")
    return spark.read.parquet(f"{folder}/listings").select(*CLEAN_COLUMNS)


CLEAN_FLAT_ADS_SQL = f"""
SELECT listing_id, {LOCALITY_NAME_SQL} AS locality, last_price, total_area, last_price / NULLIF(total_area, 0) AS price_per_m2, rooms,
       {_CEILING_SQL} AS ceiling_height, floor, floors_total, coalesce(balcony, 0) AS balcony,
       coalesce(is_apartment, false) AS is_apartment, city_centers_nearest, first_day_exposition, days_exposition
FROM flat_ads
"""


def listing_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of missing values (NULL, or NaN for floating point) per column."""
    return missing_profile(_ads(spark, root), [f.name for f in SCHEMAS["flat_ads"].fields])


LISTING_MISSING_PROFILE_SQL = "WITH t AS (SELECT count(*) AS n FROM flat_ads)\n" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, n AS rows, CAST((SELECT count(*) FROM flat_ads WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + ") AS BIGINT) AS missing, "
    + f"(SELECT count(*) FROM flat_ads WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + ") / NULLIF(n, 0) AS share FROM t"
    for f in SCHEMAS["flat_ads"].fields
)


def normalize_locality_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw locality spelling with its normal text form and listing count."""
    ads = _ads(spark, root).where(F.col("locality_name").isNotNull())
    return ads.groupBy(F.col("locality_name").alias("raw")).agg(F.count(F.lit(1)).alias("listings")).select(
        "raw", normalize_text("raw").alias("normalized"), "listings"
    )


NORMALIZE_LOCALITY_NAMES_SQL = f"""
SELECT locality_name AS raw, {_NORMALIZED_SQL} AS normalized, count(*) AS listings
FROM flat_ads WHERE locality_name IS NOT NULL GROUP BY locality_name
"""


def unify_localities(spark: SparkSession, root: str) -> DataFrame:
    """Implicit duplicates of locality names merged, with their raw variants."""
    ads = _with_locality(_ads(spark, root)).where(F.col("locality").isNotNull())
    return ads.groupBy("locality").agg(
        F.count_distinct("locality_name").alias("variants"), F.count(F.lit(1)).alias("listings"),
        F.min("locality_name").alias("example"),
    )


UNIFY_LOCALITIES_SQL = f"""
SELECT {LOCALITY_NAME_SQL} AS locality, count(DISTINCT locality_name) AS variants, count(*) AS listings, min(locality_name) AS example
FROM flat_ads WHERE locality_name IS NOT NULL GROUP BY 1
"""


def fill_ceiling_heights(spark: SparkSession, root: str) -> DataFrame:
    """Fixed ceilings, missing ones filled with the locality median (else the overall
    median)."""
    height = fixed_ceiling(F.col("ceiling_height"))
    ads = _with_locality(_ads(spark, root)).select("listing_id", "locality", height.alias("given"), height.alias("ceiling_height"))
    filled = fill_missing(ads, "ceiling_height", by=["locality"], small_domain=True)
    return filled.select(
        "listing_id", "locality", "ceiling_height",
        (F.col("given").isNull() & F.col("ceiling_height").isNotNull()).alias("filled"),
    )


FILL_CEILING_HEIGHTS_SQL = f"""
WITH a AS (SELECT listing_id, {LOCALITY_NAME_SQL} AS locality, {_CEILING_SQL} AS h FROM flat_ads),
l AS (SELECT locality, median(h) AS m FROM a GROUP BY locality),
o AS (SELECT median(h) AS m FROM a)
SELECT a.listing_id, a.locality, coalesce(a.h, l.m, o.m) AS ceiling_height, a.h IS NULL AND coalesce(l.m, o.m) IS NOT NULL AS filled
FROM a LEFT JOIN l ON a.locality IS NOT DISTINCT FROM l.locality, o
"""

# ---------------------------------------------------------------------------
# Typical values and distributions
# ---------------------------------------------------------------------------

DESCRIBED = [
    "last_price", "total_area", "living_area", "kitchen_area", "rooms", "ceiling_height",
    "floors_total", "days_exposition",
]


def listing_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of the main
    listing parameters."""
    ads = _ads(spark, root).withColumn("ceiling_height", fixed_ceiling(F.col("ceiling_height")))
    return for_each_name(describe_columns(ads, DESCRIBED), "parameter", DESCRIBED)


LISTING_DESCRIBE_SQL = "WITH a AS (SELECT *, " + _CEILING_SQL + " AS ch FROM flat_ads),\nl AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS parameter, CAST({'ch' if c == 'ceiling_height' else c} AS DOUBLE) AS v FROM a" for c in DESCRIBED
) + """)
SELECT parameter, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY parameter
"""


def listing_price_histogram(spark: SparkSession, root: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of prices; the last bin also holds the maximum."""
    return histogram(_ads(spark, root), "last_price", bins).withColumnRenamed("count", "listings")


LISTING_PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(last_price) AS lo, max(last_price) AS hi, (max(last_price) - min(last_price)) / 50 AS w FROM flat_ads),
c AS (SELECT CAST(CASE WHEN w > 0 THEN least(floor((last_price - lo) / w), 49) ELSE 0 END AS INTEGER) AS bin, count(*) AS n FROM flat_ads, b GROUP BY 1),
s AS (SELECT CAST(range AS INTEGER) AS bin FROM b, range(0, CASE WHEN b.w > 0 THEN 50 ELSE 1 END))
SELECT s.bin, lo + s.bin * w AS lower, lo + (s.bin + 1) * w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS listings
FROM s CROSS JOIN b LEFT JOIN c USING (bin)
"""


def area_price_density(spark: SparkSession, root: str) -> DataFrame:
    """Listings per (10 m² area bin, 1 million price bin) cell, with the median price
    per m²."""
    ads = _ads(spark, root).select(
        F.floor(F.col("total_area") / 10).cast("int").alias("area_bin"),
        F.floor(F.col("last_price") / 1_000_000).cast("int").alias("price_bin"),
        _ppm().alias("ppm"),
    )
    counts = ads.groupBy("area_bin", "price_bin").agg(F.count(F.lit(1)).alias("listings"))
    med = exact_quantiles(ads, "ppm", {"median_ppm": 0.5}, by=["area_bin", "price_bin"]).drop("n")
    return counts.join(med, ["area_bin", "price_bin"], "left")


AREA_PRICE_DENSITY_SQL = """
SELECT CAST(floor(total_area / 10) AS INTEGER) AS area_bin, CAST(floor(last_price / 1000000) AS INTEGER) AS price_bin,
       count(*) AS listings, median(last_price / NULLIF(total_area, 0)) AS median_ppm
FROM flat_ads GROUP BY 1, 2
"""


def flag_price_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Listings outside the interquartile fences of flats with the same room count."""
    ads = _ads(spark, root).select("listing_id", "rooms", "last_price")
    return flag_outliers(ads, "last_price", ["rooms"], k).select("listing_id", "rooms", "last_price", "lower", "upper", "outlier")


FLAG_PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT rooms, quantile_cont(last_price, 0.25) AS q1, quantile_cont(last_price, 0.75) AS q3 FROM flat_ads GROUP BY rooms),
f AS (SELECT rooms, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT a.listing_id, a.rooms, a.last_price, f.lower, f.upper, a.last_price < f.lower OR a.last_price > f.upper AS outlier
FROM flat_ads a LEFT JOIN f ON a.rooms IS NOT DISTINCT FROM f.rooms
"""

# ---------------------------------------------------------------------------
# Price factors
# ---------------------------------------------------------------------------

CORRELATION_FACTORS = [
    "total_area", "living_area", "kitchen_area", "rooms", "floors_total", "city_centers_nearest", "days_exposition",
]
RANKED_FACTORS = [
    "total_area", "living_area", "kitchen_area", "rooms", "floors_total", "floor", "city_centers_nearest",
    "parks_nearest", "ponds_nearest",
]


def listing_price_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman (Pearson of mid-ranks) correlation of price with each
    flat parameter, on rows where both are present."""
    out = correlations(_ads(spark, root), "last_price", CORRELATION_FACTORS, ("pearson", "spearman"))
    return out.select("factor", "method", "n", "corr")


LISTING_PRICE_CORRELATIONS_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT listing_id, '{f}' AS factor, CAST({f} AS DOUBLE) AS x, last_price AS y FROM flat_ads WHERE {f} IS NOT NULL AND last_price IS NOT NULL"
    for f in CORRELATION_FACTORS
) + """),
r AS (SELECT *, rank() OVER (PARTITION BY factor ORDER BY x) + (count(*) OVER (PARTITION BY factor, x) - 1) / 2.0 AS rx,
               rank() OVER (PARTITION BY factor ORDER BY y) + (count(*) OVER (PARTITION BY factor, y) - 1) / 2.0 AS ry FROM l)
SELECT factor, 'pearson' AS method, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr FROM r GROUP BY factor
UNION ALL
SELECT factor, 'spearman', count(*),
       CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0 THEN corr(rx, ry) END FROM r GROUP BY factor
"""


def price_factor_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Flat parameters ranked by the strength of their linear relation to price, with
    the least-squares slope and explained share r²."""
    scored = correlations(_ads(spark, root), "last_price", RANKED_FACTORS).select(
        "factor", "n", F.col("corr").alias("r"), "slope", "r2"
    )
    # one row per factor: the ranking window spans a fixed, small set of rows
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("factor").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


PRICE_FACTOR_RANKING_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS factor, CASE WHEN last_price IS NOT NULL THEN CAST({f} AS DOUBLE) END AS x, CASE WHEN {f} IS NOT NULL THEN last_price END AS y FROM flat_ads"
    for f in RANKED_FACTORS
) + """),
a AS (SELECT factor, count(x) AS n, CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r,
             covar_samp(x, y) / NULLIF(var_samp(x), 0) AS s FROM l GROUP BY factor)
SELECT factor, n, r, CASE WHEN r IS NOT NULL THEN s END AS slope, r * r AS r2,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, factor) AS INTEGER) AS rank FROM a
"""


def price_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Listings, mean and median price and median price per m² per number of rooms."""
    ads = _ads(spark, root)
    base = ads.groupBy("rooms").agg(F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price"))
    q = quantiles_of_columns(
        ads, ["rooms"], {"price": F.col("last_price"), "ppm": _ppm()},
        {"median_price": ("price", 0.5), "median_ppm": ("ppm", 0.5)},
    )
    return base.join(q, base["rooms"].eqNullSafe(q["rooms"]), "left").select(
        base["rooms"], "listings", "mean_price", "median_price", "median_ppm"
    )


PRICE_BY_ROOMS_SQL = """
SELECT rooms, count(*) AS listings, avg(last_price) AS mean_price, median(last_price) AS median_price,
       median(last_price / NULLIF(total_area, 0)) AS median_ppm
FROM flat_ads GROUP BY rooms
"""


def floor_category_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices of flats on the first, last and other floors."""
    cat = (
        F.when(F.col("floor") == 1, "first")
        .when(F.col("floors_total").isNotNull() & (F.col("floor") == F.col("floors_total")), "last")
        .otherwise("other")
    )
    ads = _ads(spark, root).withColumn("floor_category", cat)
    base = ads.groupBy("floor_category").agg(F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price"))
    q = quantiles_of_columns(
        ads, ["floor_category"], {"price": F.col("last_price"), "ppm": _ppm()},
        {"median_price": ("price", 0.5), "median_ppm": ("ppm", 0.5)},
    )
    return base.join(q, "floor_category", "left").select("floor_category", "listings", "median_price", "median_ppm", "mean_price")


FLOOR_CATEGORY_PRICES_SQL = """
WITH a AS (SELECT *, CASE WHEN floor = 1 THEN 'first' WHEN floors_total IS NOT NULL AND floor = floors_total THEN 'last' ELSE 'other' END AS fc FROM flat_ads)
SELECT fc AS floor_category, count(*) AS listings, median(last_price) AS median_price,
       median(last_price / NULLIF(total_area, 0)) AS median_ppm, avg(last_price) AS mean_price
FROM a GROUP BY fc
"""


def sale_speed(spark: SparkSession, root: str) -> DataFrame:
    """Days to sell: mean, median and quartiles, with counts of fast (< Q1) and slow
    (> Q3) sales."""
    ads = _ads(spark, root).select("days_exposition")
    q = exact_quantiles(ads, "days_exposition", {"q1": 0.25, "median_days": 0.5, "q3": 0.75}, small_domain=True).drop("n")
    stats = ads.agg(
        F.count("days_exposition").alias("sold"), F.count_if(F.col("days_exposition").isNull()).alias("still_listed"),
        F.avg("days_exposition").alias("mean_days"),
    )
    j = attach_scalars(ads, q).agg(
        F.count_if(F.col("days_exposition") < F.col("q1")).alias("fast"),
        F.count_if(F.col("days_exposition") > F.col("q3")).alias("slow"),
    )
    out = attach_scalars(attach_scalars(stats, q), j)
    return out.select("sold", "still_listed", "mean_days", "median_days", "q1", "q3", "fast", "slow")


SALE_SPEED_SQL = """
WITH q AS (SELECT quantile_cont(days_exposition, 0.25) AS q1, quantile_cont(days_exposition, 0.5) AS med,
                  quantile_cont(days_exposition, 0.75) AS q3 FROM flat_ads)
SELECT count(days_exposition) AS sold, count(*) FILTER (WHERE days_exposition IS NULL) AS still_listed,
       avg(days_exposition) AS mean_days, any_value(med) AS median_days, any_value(q.q1) AS q1, any_value(q.q3) AS q3,
       count(*) FILTER (WHERE days_exposition < q.q1) AS fast, count(*) FILTER (WHERE days_exposition > q.q3) AS slow
FROM flat_ads, q
"""


def unit_price_by_locality(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean price per m² in the ``n`` localities with most listings, marking the
    dearest and the cheapest."""
    ads = _with_locality(_ads(spark, root)).where(F.col("locality").isNotNull())
    per = ads.groupBy("locality").agg(F.count(F.lit(1)).alias("listings"), F.avg(_ppm()).alias("mean_ppm"))
    top = top_k(per, [F.col("listings").desc(), F.col("locality").asc()], n, "_by_size")
    w = Window.orderBy(F.col("mean_ppm").desc_nulls_last(), F.col("locality").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    last = F.max("rank").over(Window.partitionBy(F.lit(0)))
    return ranked.select(
        "locality", "listings", "mean_ppm", "rank", (F.col("rank") == 1).alias("highest"), (F.col("rank") == last).alias("lowest")
    )


UNIT_PRICE_BY_LOCALITY_SQL = f"""
WITH a AS (SELECT {LOCALITY_NAME_SQL} AS locality, last_price / NULLIF(total_area, 0) AS ppm FROM flat_ads),
p AS (SELECT locality, count(*) AS listings, avg(ppm) AS mean_ppm FROM a WHERE locality IS NOT NULL GROUP BY 1),
t AS (SELECT * FROM p ORDER BY listings DESC, locality LIMIT 10),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_ppm DESC NULLS LAST, locality) AS INTEGER) AS rank FROM t)
SELECT locality, listings, mean_ppm, rank, rank = 1 AS highest, rank = max(rank) OVER () AS lowest FROM r
"""


def listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Listings, median price and median price per m² by weekday, month and year of
    publication."""
    ads = _ads(spark, root)
    ts = F.col("first_day_exposition")
    long = ads.select(
        "last_price", _ppm().alias("ppm"),
        F.explode(F.array(
            F.struct(F.lit("weekday").alias("part"), (F.weekday(ts) + 1).alias("value")),
            F.struct(F.lit("month").alias("part"), F.month(ts).alias("value")),
            F.struct(F.lit("year").alias("part"), F.year(ts).alias("value")),
        )).alias("_s"),
    ).select("_s.part", F.col("_s.value").cast("int").alias("value"), "last_price", "ppm")
    base = long.groupBy("part", "value").agg(F.count(F.lit(1)).alias("listings"))
    q = quantiles_of_columns(
        long, ["part", "value"], {"price": F.col("last_price"), "ppm": F.col("ppm")},
        {"median_price": ("price", 0.5), "median_ppm": ("ppm", 0.5)},
    )
    return base.join(q, ["part", "value"], "left")


LISTING_SEASONALITY_SQL = """
WITH l AS (
  SELECT 'weekday' AS part, CAST(isodow(first_day_exposition) AS INTEGER) AS value, last_price, last_price / NULLIF(total_area, 0) AS ppm FROM flat_ads
  UNION ALL SELECT 'month', CAST(month(first_day_exposition) AS INTEGER), last_price, last_price / NULLIF(total_area, 0) FROM flat_ads
  UNION ALL SELECT 'year', CAST(year(first_day_exposition) AS INTEGER), last_price, last_price / NULLIF(total_area, 0) FROM flat_ads)
SELECT part, value, count(*) AS listings, median(last_price) AS median_price, median(ppm) AS median_ppm FROM l GROUP BY 1, 2
"""


def flat_price_per_km(spark: SparkSession, root: str, city: str = CITY) -> DataFrame:
    """Mean price of city flats per whole kilometre from the centre, and its change
    per kilometre."""
    ads = _with_locality(_ads(spark, root)).where(
        (F.col("locality") == city) & F.col("city_centers_nearest").isNotNull()
    )
    per = ads.groupBy(F.floor(F.col("city_centers_nearest") / 1000 + 0.5).cast("int").alias("km")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("mean_price"), F.avg(_ppm()).alias("mean_ppm")
    )
    w = Window.orderBy("km")
    return per.select(
        "km", "listings", "mean_price", "mean_ppm",
        F.when(F.lag("km").over(w) == F.col("km") - 1, F.col("mean_price") - F.lag("mean_price").over(w)).alias("change"),
    )


FLAT_PRICE_PER_KM_SQL = f"""
WITH a AS (SELECT *, {LOCALITY_NAME_SQL} AS locality FROM flat_ads),
p AS (SELECT CAST(floor(city_centers_nearest / 1000 + 0.5) AS INTEGER) AS km, count(*) AS listings, avg(last_price) AS mean_price,
             avg(last_price / NULLIF(total_area, 0)) AS mean_ppm
      FROM a WHERE locality = '{CITY}' AND city_centers_nearest IS NOT NULL GROUP BY 1)
SELECT km, listings, mean_price, mean_ppm,
       CASE WHEN lag(km) OVER (ORDER BY km) = km - 1 THEN mean_price - lag(mean_price) OVER (ORDER BY km) END AS change FROM p
"""


def listing_slice(
    spark: SparkSession, root: str, place: str = CITY, rooms: tuple[int, int] = (1, 3),
    price: tuple[float, float] = (3_000_000, 10_000_000),
) -> DataFrame:
    """Listings of one locality within a room range and a price range (bounds
    inclusive); the predicates reach the Parquet scan."""
    ads = _with_locality(_ads(spark, root))
    return ads.where(
        F.col("rooms").between(rooms[0], rooms[1])
        & F.col("last_price").between(price[0], price[1])
        & (F.col("locality") == place)
    ).select("listing_id", "locality", "rooms", "last_price", "total_area", "first_day_exposition")


LISTING_SLICE_SQL = f"""
SELECT listing_id, {LOCALITY_NAME_SQL} AS locality, rooms, last_price, total_area, first_day_exposition
FROM flat_ads WHERE {LOCALITY_NAME_SQL} = '{CITY}' AND rooms BETWEEN 1 AND 3 AND last_price BETWEEN 3000000 AND 10000000
"""


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per locality from mergeable quantile sketches
    (rank error at most 1/``accuracy`` of the group size)."""
    ads = _with_locality(_ads(spark, root))
    agg = ads.groupBy("locality").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("last_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select("locality", "listings", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
