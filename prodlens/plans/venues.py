"""Food-venue market of a city: categories, chains, streets, ratings, seats,
bills against distance from the centre, and a map grid.

``food_places`` holds one row per venue with its category, address
('city, street, house'), coordinates, rating, chain flag, seats and a free-text
average bill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.geo import haversine_km, haversine_km_sql
from prodlens.functions.text import normalize_text, street_of_address
from prodlens.operators.components import connected_components
from prodlens.operators.funnels import checkpointed
from prodlens.operators.ranks import descending_rank, exact_quantiles
from prodlens.operators.relational import top_k
from prodlens.sources import read_table, run_folder

CENTRE_LAT, CENTRE_LON = 58.02, 44.73
TOP_K = 15
BILL_PREFIX = "Средний счёт:"


def _venues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_places")


def most_frequent(df: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Most frequent ``value`` per key, ties to the first in text order.

    Counts are aggregated per (key, value) first, so the window only ranks the
    distinct values of each key.
    """
    counts = df.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy(F.col("_n").desc(), F.col(value).asc())
    return counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).select(
        *key, F.col(value).alias(out)
    )


def venue_category_structure(spark: SparkSession, root: str) -> DataFrame:
    """Venues per category with chain and non-chain counts and shares, plus a total row."""
    v = _venues(spark, root).distinct()
    r = v.rollup("category").agg(
        F.count(F.lit(1)).alias("venues"), F.count_if(F.col("chain") == 1).alias("chains"),
        F.grouping_id().alias("_gid"),
    )
    total = F.max(F.when(F.col("_gid") == 1, F.col("venues"))).over(Window.partitionBy(F.lit(0)))
    return r.select(
        F.when(F.col("_gid") == 1, F.lit("all")).otherwise(F.col("category")).alias("category"),
        "venues", "chains", (F.col("venues") - F.col("chains")).alias("non_chains"),
        (F.col("chains") / F.col("venues")).alias("chain_share"),
        (F.col("venues") / total).alias("share"),
    )


VENUE_CATEGORY_STRUCTURE_SQL = """
WITH v AS (SELECT DISTINCT * FROM food_places),
c AS (SELECT coalesce(category, 'all') AS category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chains
      FROM v GROUP BY ROLLUP (category))
SELECT category, venues, CAST(chains AS BIGINT) AS chains, CAST(venues - chains AS BIGINT) AS non_chains,
       chains / venues AS chain_share, venues / (SELECT count(*) FROM v) AS share FROM c
"""

_NORM_SQL = "replace(replace(lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), 'ё', 'е'), 'Ё', 'Е')"


def top_chains(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest chains by venues, with their main category and mean rating."""
    v = _venues(spark, root).where(F.col("chain") == 1).withColumn("chain_name", normalize_text("name"))
    base = v.groupBy("chain_name").agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
    main = most_frequent(v, ["chain_name"], "category", "category")
    ranked = top_k(base.join(main, "chain_name"), [F.col("venues").desc(), F.col("chain_name").asc()], k)
    return ranked.select("rank", "chain_name", "venues", "category", "mean_rating")


TOP_CHAINS_SQL = f"""
WITH v AS (SELECT *, {_NORM_SQL.format(c='name')} AS chain_name FROM food_places WHERE chain = 1),
cc AS (SELECT chain_name, category, count(*) AS n FROM v GROUP BY 1, 2),
mc AS (SELECT chain_name, category FROM (SELECT *, row_number() OVER (PARTITION BY chain_name ORDER BY n DESC, category) AS rk FROM cc) WHERE rk = 1),
b AS (SELECT chain_name, count(*) AS venues, avg(rating) AS mean_rating FROM v GROUP BY 1),
r AS (SELECT b.*, mc.category, row_number() OVER (ORDER BY venues DESC, chain_name) AS rk FROM b JOIN mc USING (chain_name))
SELECT CAST(rk AS INTEGER) AS rank, chain_name, venues, category, mean_rating FROM r WHERE rk <= 15
"""


def top_streets(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` streets with most venues, with distinct categories and chain venues."""
    v = _venues(spark, root).withColumn("street", street_of_address("address")).where(F.col("street").isNotNull())
    base = v.groupBy("street").agg(
        F.count(F.lit(1)).alias("venues"), F.count_distinct("category").alias("categories"),
        F.count_if(F.col("chain") == 1).alias("chains"),
    )
    ranked = top_k(base, [F.col("venues").desc(), F.col("street").asc()], k)
    return ranked.select("rank", "street", "venues", "categories", "chains")


ADDRESS_STREET_SQL = f"""CASE WHEN length(address) - length(replace(address, ',', '')) >= 2 THEN
    regexp_replace({_NORM_SQL.format(c="split_part(address, ',', 2)")},
                   '^(.+) (улица|проспект|переулок|шоссе|бульвар|набережная)$', '\\2 \\1') END"""

TOP_STREETS_SQL = f"""
WITH v AS (
  SELECT *, {ADDRESS_STREET_SQL} AS street
  FROM food_places WHERE length(address) - length(replace(address, ',', '')) >= 2
),
b AS (SELECT street, count(*) AS venues, count(DISTINCT category) AS categories, count(*) FILTER (WHERE chain = 1) AS chains FROM v GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY venues DESC, street) AS rk FROM b)
SELECT CAST(rk AS INTEGER) AS rank, street, venues, categories, CAST(chains AS BIGINT) AS chains FROM r WHERE rk <= 15
"""


def one_edit_pairs(forms: DataFrame, name: str, key: str) -> DataFrame:
    """Pairs of distinct forms whose keys are at most one character edit apart.

    Candidates come from a symmetric deletion index: every key is emitted with
    itself and each of its one-character deletions, and two keys within one edit
    always share one of these strings, so an equi-join on them finds every pair
    without pairing all forms.  Candidates are then verified with ``levenshtein``.
    """
    variants = forms.select(
        name, key,
        F.explode(
            F.array_union(
                F.array(F.col(key)),
                F.expr(f"transform(sequence(1, greatest(length({key}), 1)), i -> concat(substring({key}, 1, i - 1), substring({key}, i + 1)))"),
            )
        ).alias("_v"),
    ).distinct()
    a = variants.toDF("name_a", "key_a", "_v")
    b = variants.toDF("name_b", "key_b", "_v")
    pairs = a.join(b, "_v").where(F.col("name_a") < F.col("name_b")).select(
        "name_a", "name_b", "key_a", "key_b"
    ).distinct()
    return pairs.withColumn("edits", F.levenshtein("key_a", "key_b")).where(F.col("edits") <= 1)


def unify_chains(venues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge chain names whose keys are linked by single edits.

    Returns the chains and the synonym table ``(name, chain_name)``.  A chain is called like
    its key with most venues."""
    names = checkpointed(venues.groupBy("name").agg(F.count("*").alias("venues")).withColumn("key", normalize_text("name")))
    keys = names.groupBy("key").agg(F.sum("venues").alias("venues"))
    linked = connected_components(one_edit_pairs(keys.withColumn("form", F.col("key")), "form", "key"), "key_a", "key_b")
    grouped = keys.join(linked.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    titles = grouped.groupBy("group").agg(F.min(F.struct(-F.col("venues"), "key"))["key"].alias("chain_name"))
    synonyms = names.join(grouped.select("key", "group"), "key").join(titles, "group").select("name", "chain_name", "venues")
    chains = synonyms.groupBy("chain_name").agg(F.count("*").alias("forms"), F.sum("venues").alias("venues"))
    return chains, synonyms.drop("venues")


def unify_chain_names(spark: SparkSession, root: str) -> DataFrame:
    """Venues of each real chain, its name's spelling variants merged.

    The synonym table behind it is written to the run's folder."""
    chains, synonyms = unify_chains(_venues(spark, root).where(F.col("chain") == 1))
    synonyms.write.parquet(f"{run_folder(spark, 'unify_chain_names')}/synonyms")
    return descending_rank(checkpointed(chains), "venues")


CHAIN_TABLES_SQL = f"""n AS (SELECT name, count(*) AS venues, {_NORM_SQL.format(c='name')} AS key FROM food_places WHERE chain = 1 GROUP BY name),
k AS (SELECT key, sum(venues) AS venues FROM n GROUP BY key),
d AS (SELECT DISTINCT key, v FROM (SELECT key, key AS v FROM k UNION ALL
      SELECT key, substring(key, 1, i - 1) || substring(key, i + 1) FROM (SELECT key, unnest(range(1, length(key) + 1)) AS i FROM k))),
e AS (SELECT DISTINCT a.key AS x, b.key AS y FROM d a JOIN d b USING (v) WHERE a.key <> b.key AND abs(length(a.key) - length(b.key)) <= 1
      AND (length(a.key) <> length(b.key) AND (a.v = a.key OR b.v = b.key) OR length(a.key) = length(b.key)
           AND len(list_filter(range(1, length(a.key) + 1), lambda i: substring(a.key, i, 1) <> substring(b.key, i, 1))) = 1)),
r AS (SELECT key, key AS other FROM k UNION SELECT r.key, e.y FROM r JOIN e ON e.x = r.other),
g AS (SELECT key, min(other) AS grp FROM r GROUP BY key),
t AS (SELECT grp, arg_min(key, (-venues, key)) AS chain_name FROM g JOIN k USING (key) GROUP BY grp)"""

UNIFY_CHAIN_NAMES_SQL = f"""
WITH RECURSIVE {CHAIN_TABLES_SQL}
SELECT chain_name, count(*) AS forms, CAST(sum(n.venues) AS BIGINT) AS venues, CAST(rank() OVER (ORDER BY sum(n.venues) DESC) AS INTEGER) AS rank
FROM n JOIN g USING (key) JOIN t USING (grp) GROUP BY chain_name
"""


def chain_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Chain names that are spelling variants of each other (keys within one edit)."""
    v = _venues(spark, root).where(F.col("chain") == 1)
    forms = v.groupBy("name").agg(F.count(F.lit(1)).alias("venues")).withColumn("key", normalize_text("name"))
    pairs = one_edit_pairs(forms, "name", "key")
    fa = forms.select(F.col("name").alias("name_a"), F.col("venues").alias("venues_a"))
    fb = forms.select(F.col("name").alias("name_b"), F.col("venues").alias("venues_b"))
    return pairs.join(fa, "name_a").join(fb, "name_b").select(
        "name_a", "name_b", F.col("edits").cast("int").alias("edits"), "venues_a", "venues_b"
    )


CHAIN_NAME_VARIANTS_SQL = f"""
WITH f AS (SELECT name, count(*) AS venues, {_NORM_SQL.format(c='name')} AS key FROM food_places WHERE chain = 1 GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.key, b.key) AS INTEGER) AS edits, a.venues AS venues_a, b.venues AS venues_b
FROM f a JOIN f b ON a.name < b.name WHERE levenshtein(a.key, b.key) <= 1
"""


def rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum, quartiles and maximum of venue ratings per category."""
    v = _venues(spark, root)
    base = v.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
    )
    q = exact_quantiles(v, "rating", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["category"], small_domain=True).drop("n")
    return base.join(q, "category", "left").select(
        "category", "venues", "mean_rating", "min_rating", "q1", "median", "q3", "max_rating"
    )


RATING_BY_CATEGORY_SQL = """
SELECT category, count(*) AS venues, avg(rating) AS mean_rating, min(rating) AS min_rating,
       quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3, max(rating) AS max_rating
FROM food_places GROUP BY category
"""


def average_bill(text: Column) -> Column:
    """Average bill from text such as 'Средний счёт:500–1000 ₽' (range midpoint),
    'Средний счёт:≈800 ₽' or 'Средний счёт:от 250 ₽'; NULL for any other text."""
    num = r"(\d+(?:\.\d+)?)"
    rest = F.when(text.startswith(BILL_PREFIX), F.substring(text, len(BILL_PREFIX) + 1, 1 << 20))
    lo = F.regexp_extract(rest, rf"^\s*{num}\s*[–-]\s*{num}", 1)
    hi = F.regexp_extract(rest, rf"^\s*{num}\s*[–-]\s*{num}", 2)
    approx = F.regexp_extract(rest, rf"^\s*≈\s*{num}", 1)
    frm = F.regexp_extract(rest, rf"^\s*от\s+{num}", 1)
    return (
        F.when(lo != "", (lo.cast("double") + hi.cast("double")) / 2)
        .when(approx != "", approx.cast("double"))
        .when(frm != "", frm.cast("double"))
    )


def venue_price_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median average bill per one-kilometre ring around the centre, and the
    change of the mean from the previous ring."""
    v = _venues(spark, root).select(
        F.floor(haversine_km(F.col("lat"), F.col("lon"), CENTRE_LAT, CENTRE_LON)).cast("int").alias("ring_km"),
        average_bill(F.col("avg_bill")).alias("bill"),
    ).where(F.col("bill").isNotNull())
    base = v.groupBy("ring_km").agg(F.count(F.lit(1)).alias("venues"), F.avg("bill").alias("mean_bill"))
    med = exact_quantiles(v, "bill", {"median_bill": 0.5}, by=["ring_km"], small_domain=True).drop("n")
    j = base.join(med, "ring_km")
    w = Window.orderBy("ring_km")
    prev_ring, prev_mean = F.lag("ring_km").over(w), F.lag("mean_bill").over(w)
    return j.select(
        "ring_km", "venues", "mean_bill", "median_bill",
        F.when(prev_ring == F.col("ring_km") - 1, F.col("mean_bill") - prev_mean).alias("change"),
    )


def _bill_sql() -> str:
    rest = f"CASE WHEN starts_with(avg_bill, '{BILL_PREFIX}') THEN substr(avg_bill, {len(BILL_PREFIX) + 1}) END"
    num = "(\\d+(?:\\.\\d+)?)"
    lo = f"regexp_extract({rest}, '^\\s*{num}\\s*[–-]\\s*{num}', 1)"
    hi = f"regexp_extract({rest}, '^\\s*{num}\\s*[–-]\\s*{num}', 2)"
    ap = f"regexp_extract({rest}, '^\\s*≈\\s*{num}', 1)"
    fr = f"regexp_extract({rest}, '^\\s*от\\s+{num}', 1)"
    return (
        f"CASE WHEN {lo} <> '' THEN (CAST({lo} AS DOUBLE) + CAST({hi} AS DOUBLE)) / 2 "
        f"WHEN {ap} <> '' THEN CAST({ap} AS DOUBLE) WHEN {fr} <> '' THEN CAST({fr} AS DOUBLE) END"
    )


BILL_VALUE_SQL = _bill_sql()

VENUE_PRICE_BY_DISTANCE_SQL = f"""
WITH v AS (SELECT CAST(floor({haversine_km_sql('lat', 'lon', CENTRE_LAT, CENTRE_LON)}) AS INTEGER) AS ring_km, {BILL_VALUE_SQL} AS bill FROM food_places),
r AS (SELECT ring_km, count(*) AS venues, avg(bill) AS mean_bill, median(bill) AS median_bill FROM v WHERE bill IS NOT NULL GROUP BY 1)
SELECT ring_km, venues, mean_bill, median_bill,
  CASE WHEN lag(ring_km) OVER (ORDER BY ring_km) = ring_km - 1 THEN mean_bill - lag(mean_bill) OVER (ORDER BY ring_km) END AS change
FROM r
"""


def venue_map_cells(spark: SparkSession, root: str, cell_deg: float = 0.01) -> DataFrame:
    """Venue count, mean rating, chain share and top category per map cell."""
    scale = round(1 / cell_deg)
    v = _venues(spark, root).withColumn("lat_cell", F.floor(F.col("lat") * scale).cast("int")).withColumn(
        "lon_cell", F.floor(F.col("lon") * scale).cast("int")
    )
    base = v.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("chain") == 1, 1.0).otherwise(0.0)).alias("chain_share"),
    )
    top = most_frequent(v, ["lat_cell", "lon_cell"], "category", "top_category")
    return base.join(top, ["lat_cell", "lon_cell"])


VENUE_MAP_CELLS_SQL = """
WITH v AS (SELECT *, CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell FROM food_places),
cc AS (SELECT lat_cell, lon_cell, category, count(*) AS n FROM v GROUP BY 1, 2, 3),
tc AS (SELECT lat_cell, lon_cell, category AS top_category FROM (
         SELECT *, row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY n DESC, category) AS rk FROM cc) WHERE rk = 1)
SELECT lat_cell, lon_cell, count(*) AS venues, avg(rating) AS mean_rating, avg(CASE WHEN chain = 1 THEN 1.0 ELSE 0.0 END) AS chain_share,
       any_value(tc.top_category) AS top_category
FROM v JOIN tc USING (lat_cell, lon_cell) GROUP BY 1, 2
"""


def seats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Typical seats per category: count with seats, mean, median, upper quartile, max."""
    v = _venues(spark, root)
    base = v.groupBy("category").agg(
        F.count("seats").alias("venues_with_seats"), F.avg("seats").alias("mean_seats"), F.max("seats").alias("max_seats"),
    )
    q = exact_quantiles(v, "seats", {"median_seats": 0.5, "q3_seats": 0.75}, by=["category"], small_domain=True).drop("n")
    return base.join(q, "category", "left").select(
        "category", "venues_with_seats", "mean_seats", "median_seats", "q3_seats", "max_seats"
    )


SEATS_BY_CATEGORY_SQL = """
SELECT category, count(seats) AS venues_with_seats, avg(seats) AS mean_seats, quantile_cont(seats, 0.5) AS median_seats,
       quantile_cont(seats, 0.75) AS q3_seats, max(seats) AS max_seats
FROM food_places GROUP BY category
"""
