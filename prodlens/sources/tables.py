"""Schemas of the product-analytics tables and a schema-enforcing reader.

Every table is read with an explicit schema, so a file with a drifted type fails
at the scan instead of producing silently different results, and the Parquet
scan only decodes the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # mobile-app log of an A/A/B experiment
    "app_events": _schema(
        ("device_id", _L), ("event_name", _S), ("event_ts", _TS),
        ("exp_id", _I), ("app_version", _S), ("upload_ts", _TS),
    ),
    # news-card feed: visits per minute, card topic, source topic and age group
    "card_visits": _schema(
        ("record_id", _L), ("item_topic", _S), ("source_topic", _S),
        ("age_segment", _S), ("dt", _TS), ("visits", _L),
    ),
    # app sessions, purchases and advertising spend
    "user_sessions": _schema(
        ("user_id", _L), ("region", _S), ("device", _S), ("channel", _S),
        ("session_start", _TS), ("session_end", _TS),
    ),
    "user_orders": _schema(("user_id", _L), ("event_dt", _TS), ("revenue", _D)),
    "ad_costs": _schema(("dt", _DT), ("channel", _S), ("costs", _D)),
    # backlog of product hypotheses
    "hypotheses": _schema(
        ("hypothesis", _S), ("reach", _I), ("impact", _I), ("confidence", _I), ("effort", _I),
    ),
    # web-shop A/B test
    "test_visits": _schema(("visitor_id", _L), ("visit_date", _DT), ("grp", _S)),
    "test_orders": _schema(
        ("transaction_id", _L), ("visitor_id", _L), ("order_date", _DT),
        ("revenue", _D), ("grp", _S),
    ),
    # bank customers with a churn label
    "bank_customers": _schema(
        ("user_id", _L), ("score", _I), ("city", _S), ("gender", _S), ("age", _I),
        ("equity", _I), ("balance", _D), ("products", _I), ("credit_card", _I),
        ("last_activity", _I), ("est_salary", _D), ("churn", _I),
    ),
    # video-game catalogue with regional sales
    "game_titles": _schema(
        ("name", _S), ("platform", _S), ("year_of_release", _I), ("genre", _S),
        ("na_sales", _D), ("eu_sales", _D), ("jp_sales", _D), ("other_sales", _D),
        ("critic_score", _D), ("user_score", _S), ("rating", _S),
    ),
    # flat listings of a city and its suburbs
    "flat_ads": _schema(
        ("listing_id", _L), ("total_images", _I), ("last_price", _D), ("total_area", _D),
        ("first_day_exposition", _TS), ("rooms", _I), ("ceiling_height", _D),
        ("floors_total", _I), ("living_area", _D), ("floor", _I), ("is_apartment", _B),
        ("studio", _B), ("open_plan", _B), ("kitchen_area", _D), ("balcony", _I),
        ("locality_name", _S), ("airports_nearest", _D), ("city_centers_nearest", _D),
        ("parks_around3000", _I), ("parks_nearest", _D), ("ponds_around3000", _I),
        ("ponds_nearest", _D), ("days_exposition", _I),
    ),
    # food venues of the same city
    "food_places": _schema(
        ("place_id", _L), ("name", _S), ("category", _S), ("address", _S),
        ("district", _S), ("hours", _S), ("lat", _D), ("lon", _D), ("rating", _D),
        ("price", _S), ("avg_bill", _S), ("chain", _I), ("seats", _I),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a dataset folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table of the dataset at ``root`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{root.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {fmt!r}")
