"""Whole market studies: each combines the focused analyses of one subject
into a single long table of findings, the data behind a study's report.

Columns: section (which analysis), item (the row it describes, key values
joined by '/'), metric, value (numbers) and note (text findings).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.plans import bank, flats, games, venues
from prodlens.sources import read_table


def findings(section: str, df: DataFrame, item: Sequence[str], metrics: Sequence[str], notes: Sequence[str] = ()) -> DataFrame:
    """Reshape one analysis into finding rows: one per row and metric or note."""
    key = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in item]) if item else F.lit("all")
    parts = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("note"))
        for m in metrics
    ] + [
        F.struct(F.lit(n).alias("metric"), F.lit(None).cast("double").alias("value"), F.col(n).cast("string").alias("note"))
        for n in notes
    ]
    return df.select(F.lit(section).alias("section"), key.alias("item"), F.explode(F.array(*parts)).alias("_f")).select(
        "section", "item", "_f.metric", "_f.value", "_f.note"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def game_market_study(spark: SparkSession, root: str) -> DataFrame:
    """Relevant period, platform trends and patterns, genres, regional portraits,
    score effects and user-score tests, for planning next year's campaign."""
    titles = games.conform(read_table(spark, root, "game_titles"))
    period = games.relevant_period(titles).agg(
        F.min("year_of_release").alias("first_year"), F.max("year_of_release").alias("last_year"), F.count(F.lit(1)).alias("titles")
    )
    return _union([
        findings("relevant_period", period, [], ["first_year", "last_year", "titles"]),
        findings("platform_trend", games.platform_yearly_sales_change(spark, root), ["platform", "year"], ["sales", "rel_change"]),
        findings("platform_patterns", games.platform_sales_patterns(spark, root), ["platform"], ["titles", "sales", "median_sales", "peak_year"]),
        findings("genres", games.genre_sales_summary(spark, root), ["genre"], ["titles", "sales", "median_sales", "share"]),
        findings("regional_portrait", games.regional_top_genres(spark, root), ["region", "dimension", "rank"], ["sales", "share"], ["value"]),
        findings("score_effect", games.score_sales_relation(spark, root), ["platform", "score"], ["n", "corr"]),
        findings("user_score_tests", games.game_user_score_ttest(spark, root), ["dimension", "value_a", "value_b"], ["mean_a", "mean_b", "t", "p"], ["reject"]),
    ])


def food_market_study(spark: SparkSession, root: str) -> DataFrame:
    """Categories, chains, streets, ratings, seats and bills against distance from the
    centre, for choosing the format and place of a new venue."""
    return _union([
        findings("categories", venues.venue_category_structure(spark, root), ["category"], ["venues", "share", "chain_share"]),
        findings("top_chains", venues.top_chains(spark, root), ["rank"], ["venues", "mean_rating"], ["chain_name", "category"]),
        findings("top_streets", venues.top_streets(spark, root), ["rank"], ["venues", "categories", "chains"], ["street"]),
        findings("ratings", venues.rating_by_category(spark, root), ["category"], ["mean_rating", "median"]),
        findings("seats", venues.seats_by_category(spark, root), ["category"], ["median_seats", "q3_seats"]),
        findings("bill_by_distance", venues.venue_price_by_distance(spark, root), ["ring_km"], ["venues", "mean_bill", "median_bill", "change"]),
    ])


def flat_market_study(spark: SparkSession, root: str) -> DataFrame:
    """Typical flats, time to sell, price factors, seasonality, price per m² by
    locality and price per kilometre from the centre."""
    return _union([
        findings("typical_flat", flats.listing_describe(spark, root), ["parameter"], ["n", "mean", "median", "q1", "q3"]),
        findings("sale_speed", flats.sale_speed(spark, root), [], ["sold", "median_days", "q1", "q3", "fast", "slow"]),
        findings("price_factors", flats.price_factor_ranking(spark, root), ["factor"], ["rank", "r", "slope"]),
        findings("floors", flats.floor_category_prices(spark, root), ["floor_category"], ["listings", "median_price"]),
        findings("seasonality", flats.listing_seasonality(spark, root), ["part", "value"], ["listings", "median_price"]),
        findings("unit_price_by_locality", flats.unit_price_by_locality(spark, root), ["locality"], ["listings", "mean_ppm", "rank"]),
        findings("price_per_km", flats.flat_price_per_km(spark, root), ["km"], ["listings", "mean_price", "change"]),
    ])


def bank_churn_study(spark: SparkSession, root: str) -> DataFrame:
    """Portraits of leavers, high-churn segments, hypothesis tests with the chosen
    method, and the dashboard table."""
    return _union([
        findings("feature_rates", bank.churn_feature_rates(spark, root), ["feature", "level"], ["customers", "churn_rate", "lift"]),
        findings("segments", bank.churn_segments(spark, root), ["feature_a", "value_a", "feature_b", "value_b"], ["customers", "churn_rate", "rank"]),
        findings("tests", bank.churn_group_tests(spark, root), ["feature"], ["mean_a", "mean_b", "t_p", "mw_p"], ["differs"]),
        findings("test_choice", bank.choose_test_method(spark, root), ["feature"], ["var_ratio"], ["method"]),
        findings("dashboard", bank.churn_dashboard_table(bank.customers_with_bands(spark, root)), ["city", "gender", "age_band"], ["customers", "churn_rate"]),
    ])
