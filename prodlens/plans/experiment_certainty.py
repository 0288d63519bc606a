"""How sure the web-shop test's result is: intervals of its uplift, and daily stopping rules.

Visitors with rows in both groups are left out, as in all comparisons of this test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.operators.bootstrap import resampled_sums
from prodlens.operators.funnels import checkpointed
from prodlens.operators.relational import attach_scalars
from prodlens.operators.sequential import stopping_boundaries_udf
from prodlens.plans.webshop_test import abnormal_visitors, consistent_rows
from prodlens.sources import read_table

FIRST_LOOK = 0.2
RESAMPLES = 2000


def uplift_intervals(visits: DataFrame, orders: DataFrame, abnormal: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """95% bootstrap intervals of group B's uplift over A in average check and orders per visitor.

    Visitors are resampled with all their orders, with and without those in ``abnormal``.
    Visitors without orders differ in nothing, so they share one row per group.
    """
    visits, orders = consistent_rows(visits, orders)
    stacked = visits.select("visitor_id", "grp", F.lit(1).alias("visitors"), F.lit(0).alias("orders"), F.lit(0.0).alias("revenue"))
    stacked = stacked.unionByName(orders.select("visitor_id", "grp", F.lit(0).alias("visitors"), F.lit(1).alias("orders"), "revenue"))
    each = stacked.groupBy("visitor_id", "grp").agg(
        F.max("visitors").alias("visitors"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    each = each.join(abnormal.select("visitor_id", F.lit(0).alias("normal")).distinct(), "visitor_id", "left").fillna(1, ["normal"])
    shape = ["grp", "visitors", "orders", "revenue", "normal"]
    who = F.when(F.col("orders") > 0, F.col("visitor_id"))
    rows = each.groupBy(F.xxhash64("grp", who).alias("key"), *shape).agg(F.count("*").alias("units"))
    sums = {"visitors": F.col("visitors"), "visitor_orders": F.col("visitors") * F.col("orders"), "orders": F.col("orders"), "revenue": F.col("revenue")}
    data = {"raw": F.lit(1), "cleaned": F.col("normal")}
    values = {f"{name}_{which}": value * kept for which, kept in data.items() for name, value in sums.items()}
    drawn = resampled_sums(rows.select("grp", "key", "units", *[v.alias(n) for n, v in values.items()]), "grp", "key", "units", list(values), resamples)

    def uplift(value: str, per: str, which: str) -> Column:
        means = [
            F.try_divide(*[F.sum(F.when(F.col("grp") == group, F.col(f"{c}_{which}"))) for c in (value, per)]) for group in "BA"
        ]
        return F.try_divide(*means) - 1

    metrics = {"orders_per_visitor": ("visitor_orders", "visitors"), "average_check": ("revenue", "orders")}
    found = drawn.groupBy("resample").agg(
        F.array(*[
            F.struct(F.lit(metric).alias("metric"), F.lit(which).alias("data"), uplift(*columns, which).alias("uplift"))
            for metric, columns in metrics.items() for which in data
        ]).alias("found")
    )
    limits = (
        found.select("resample", F.inline("found")).groupBy("metric", "data")
        .agg(
            F.max(F.when(F.col("resample") == 0, F.col("uplift"))).alias("uplift"),
            F.percentile(F.when(F.col("resample") > 0, F.col("uplift")), [0.025, 0.975]).alias("limits"),
        )
    )
    defined = F.col("uplift").isNotNull()
    return limits.select(
        "metric", "data", "uplift", F.when(defined, F.col("limits")[0]).alias("low"), F.when(defined, F.col("limits")[1]).alias("high")
    )


def revenue_uplift_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How certain is the web-shop test's gain in average check and orders per visitor?"""
    visits, orders = read_table(spark, root, "test_visits"), read_table(spark, root, "test_orders")
    return uplift_intervals(visits, orders, abnormal_visitors(visits, orders))


def daily_moments(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date, what each group gains: visitors, their orders, and the sum of squared order counts.

    A visitor counts from the first visit, with all orders up to then.
    """
    first = visits.groupBy("visitor_id", "grp").agg(F.min("visit_date").alias("first"))
    daily = (
        orders.select("visitor_id", "order_date").join(first, "visitor_id")
        .groupBy("visitor_id", "grp", F.greatest("order_date", "first").alias("date")).agg(F.count("*").alias("new"))
    )
    so_far = F.sum("new").over(Window.partitionBy("visitor_id").orderBy("date"))
    squares = so_far * so_far - (so_far - F.col("new")) * (so_far - F.col("new"))
    changes = daily.select("date", "grp", F.lit(0).alias("visitors"), F.col("new").alias("orders"), squares.alias("squares"))
    changes = changes.unionByName(first.select(F.col("first").alias("date"), "grp", F.lit(1).alias("visitors"), F.lit(0).alias("orders"), F.lit(0).alias("squares")))
    return changes.groupBy("date").agg(*[
        F.sum(F.when(F.col("grp") == group, F.col(c)).otherwise(0)).alias(f"{c}_{group}")
        for group in "AB" for c in ("visitors", "orders", "squares")
    ])


def early_stops(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date: share of information, z of orders per visitor, boundary and decision.

    Tests are looked at daily from ``FIRST_LOOK`` of all visitors on, yet stop wrongly in at most
    5% of cases.
    """
    visits, orders = consistent_rows(visits, orders)
    gained = daily_moments(visits, orders)
    span = visits.select(F.col("visit_date").alias("d")).unionByName(orders.select(F.col("order_date").alias("d"))).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    dates = span.where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("date"))
    past = Window.orderBy("date")  # one row per date
    totals = dates.join(gained, "date", "left").fillna(0).select(
        "date", (F.col("visitors_A") + F.col("visitors_B")).alias("new"), *[F.sum(c).over(past).alias(c) for c in gained.columns[1:]]
    )

    def moments(group: str) -> tuple[Column, Column]:
        n, total, squares = (F.col(f"{c}_{group}").cast("double") for c in ("visitors", "orders", "squares"))
        return F.try_divide(total, n), F.try_divide(F.try_divide(squares - F.try_divide(total * total, n), n - 1), n)

    (mean_a, error_a), (mean_b, error_b) = moments("A"), moments("B")
    everyone = F.col("visitors_A") + F.col("visitors_B")
    measured = checkpointed(totals.select(
        "date", F.try_divide(everyone.cast("double"), F.max(everyone).over(Window.partitionBy(F.lit(0))).cast("double")).alias("information"),
        F.when(error_a + error_b > 1e-15, (mean_b - mean_a) / F.sqrt(error_a + error_b)).alias("z"), "new",
    ))
    looks = measured.where((F.col("information") >= FIRST_LOOK) & (F.col("new") > 0)).agg(
        F.array_sort(F.collect_list(F.struct("date", "information"))).alias("looks")  # one per date
    )
    limits = looks.select(F.explode(F.arrays_zip("looks.date", stopping_boundaries_udf("looks.information").alias("boundary"))).alias("look"))
    limits = limits.select(F.col("look.date").alias("date"), F.col("look.boundary").alias("boundary"))
    judged = measured.join(limits, "date", "left")
    crossed = judged.where(F.abs("z") >= F.col("boundary")).agg(F.min("date").alias("stop"), F.min_by("z", "date").alias("stop_z"))
    last = F.max("date").over(Window.partitionBy(F.lit(0)))
    return attach_scalars(judged, crossed).select(
        "date", "information", "z", "boundary",
        F.when((F.col("date") >= F.col("stop")) & (F.col("stop_z") > 0), "stop: B better")
        .when(F.col("date") >= F.col("stop"), "stop: A better")
        .when(F.col("date") == last, "stop: no difference").otherwise("continue").alias("decision"),
    )


def early_stop_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """On which day might the web-shop test have stopped?"""
    return early_stops(read_table(spark, root, "test_visits"), read_table(spark, root, "test_orders"))
