"""Where to open the next venue: a clean venue table, reach of chains, nearest competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import street_of_address
from prodlens.operators.neighbours import nearest_neighbours
from prodlens.operators.relational import attach_scalars
from prodlens.plans.venues import ADDRESS_STREET_SQL, BILL_VALUE_SQL, CHAIN_TABLES_SQL, average_bill, unify_chains
from prodlens.sources import read_table, run_folder


def with_chains(venues: DataFrame) -> DataFrame:
    """Add ``chain_name``, the merged chain of chain venues; NULL for others."""
    _, synonyms = unify_chains(venues.where("chain = 1"))
    names = synonyms.select(F.lit(1).alias("chain"), "name", "chain_name")
    return venues.join(names, ["chain", "name"], "left")


def clean_food_places(spark: SparkSession, root: str) -> DataFrame:
    """The venue table with merged chain names, streets and bills as numbers, written to the run's folder."""
    path = f"{run_folder(spark, 'clean_food_places')}/venues"
    with_chains(read_table(spark, root, "food_places")).select(
        "place_id", "name", "chain_name", "category", "district", street_of_address("address").alias("street"), "lat", "lon",
        "rating", "price", average_bill(F.col("avg_bill")).alias("bill"), "chain", "seats",
    ).write.parquet(path)
    return spark.read.parquet(path)


CLEAN_FOOD_PLACES_SQL = f"""
WITH RECURSIVE {CHAIN_TABLES_SQL},
names AS (SELECT name, chain_name FROM n JOIN g USING (key) JOIN t USING (grp))
SELECT place_id, f.name, CASE WHEN chain = 1 THEN chain_name END AS chain_name, category, district, {ADDRESS_STREET_SQL} AS street,
       lat, lon, rating, price, {BILL_VALUE_SQL} AS bill, chain, seats
FROM food_places f LEFT JOIN names USING (name)
"""


def chain_reach(venues: DataFrame) -> DataFrame:
    """Venues of each chain in each district, its reach over districts, and where it is thin.

    ``gap`` is how many venues the chain would have more if it followed all venues."""
    venues = with_chains(venues)
    counted = venues.where("chain_name is not null").groupBy("chain_name", "district").agg(F.count("*").alias("venues"))
    sizes = venues.groupBy("district").agg(F.count("*").alias("n"))
    districts = sizes.agg(F.collect_list(F.struct("district", "n")).alias("districts"), F.sum("n").alias("everything"))  # of one city
    chains = counted.groupBy("chain_name").agg(F.sum("venues").alias("total"), F.count("*").alias("reached"))
    grid = attach_scalars(chains, districts).withColumn("n_districts", F.size("districts")).select("*", F.inline("districts"))
    found = F.coalesce("venues", F.lit(0))
    return grid.join(counted, ["chain_name", "district"], "left").select(
        "chain_name", "district", found.alias("venues"), (F.col("reached") / F.col("n_districts")).alias("reach"),
        (F.col("total") * F.col("n") / F.col("everything") - found).alias("gap"),
    )


def chain_reach_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of districts by each merged chain, to choose where it could open next."""
    return chain_reach(read_table(spark, root, "food_places"))


CHAIN_REACH_BY_DISTRICT_SQL = f"""
WITH RECURSIVE {CHAIN_TABLES_SQL},
names AS (SELECT name, chain_name FROM n JOIN g USING (key) JOIN t USING (grp)),
c AS (SELECT chain_name, district, count(*) AS venues FROM food_places JOIN names USING (name) WHERE chain = 1 GROUP BY 1, 2),
a AS (SELECT chain_name, sum(venues) AS total, count(*) AS reached FROM c GROUP BY 1),
s AS (SELECT district, count(*) AS n, count(*) / (SELECT count(*) FROM food_places) AS share FROM food_places GROUP BY 1)
SELECT a.chain_name, s.district, coalesce(c.venues, 0) AS venues, a.reached / (SELECT count(*) FROM s) AS reach,
       a.total * s.share - coalesce(c.venues, 0) AS gap
FROM a CROSS JOIN s LEFT JOIN c ON c.chain_name = a.chain_name AND c.district = s.district
"""


def nearest_competitors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest venues of the same category around every venue."""
    found = nearest_neighbours(read_table(spark, root, "food_places"), "place_id", "lat", "lon", k, by=["category"])
    return found.select("place_id", "rank", F.col("neighbour").alias("competitor_id"), "distance_m")


NEAREST_COMPETITORS_SQL = """
WITH d AS (
  SELECT a.place_id, b.place_id AS competitor_id,
    CAST(round(2000 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2))))) AS BIGINT) AS distance_m
  FROM food_places a JOIN food_places b ON a.category = b.category AND a.place_id <> b.place_id),
r AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_m, competitor_id) AS rank FROM d)
SELECT place_id, CAST(rank AS INTEGER) AS rank, competitor_id, distance_m FROM r WHERE rank <= 5
"""
