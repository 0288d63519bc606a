"""A/B test of a web shop: cumulative metrics, split checks, abnormal visitors
and Mann-Whitney tests on raw and cleaned data; plus the hypothesis backlog
scored by ICE and RICE.

``test_visits`` holds one row per visit (visitor, date, group A or B) and
``test_orders`` one row per order.  A visitor seen in both groups breaks the
assignment and is left out of the comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.distributions import chi2_sf, normal_two_sided_p_sql
from prodlens.functions.text import strip_ws
from prodlens.operators.funnels import checkpointed
from prodlens.operators.ranks import exact_quantiles, mann_whitney
from prodlens.operators.relational import attach_scalars, for_each_name
from prodlens.sources import read_table, run_folder

GROUPS = ["A", "B"]


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "test_visits"), read_table(spark, root, "test_orders")


def both_groups_visitors(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitor ids with rows in both groups, across visits and orders together."""
    rows = visits.select("visitor_id", "grp").unionByName(orders.select("visitor_id", "grp"))
    return (
        rows.groupBy("visitor_id")
        .agg(F.min("grp").alias("lo"), F.max("grp").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("visitor_id")
    )


# ---------------------------------------------------------------------------
# Cumulative metrics
# ---------------------------------------------------------------------------


def cumulative_metrics(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Per group and date on a gap-free date spine: cumulative visitors (sum of daily
    distinct visitors), orders, revenue, average check and orders per visitor."""
    daily_v = visits.groupBy("grp", F.col("visit_date").alias("date")).agg(
        F.count_distinct("visitor_id").alias("_v")
    )
    daily_o = orders.groupBy("grp", F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("_o"), F.sum("revenue").alias("_r")
    )
    # one row per group and day with any visit or order; reused for the date span,
    # the groups and the values, so it is materialised once
    daily = checkpointed(daily_v.join(daily_o, ["grp", "date"], "full_outer"))
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = attach_scalars(daily.select("grp").distinct(), bounds).select(
        "grp", F.explode(F.sequence("lo", "hi")).alias("date")
    )
    w = Window.partitionBy("grp").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    j = spine.join(daily, ["grp", "date"], "left")
    out = j.select(
        "grp", "date",
        F.sum(F.coalesce("_v", F.lit(0))).over(w).cast("long").alias("visitors"),
        F.sum(F.coalesce("_o", F.lit(0))).over(w).cast("long").alias("orders"),
        F.sum(F.coalesce("_r", F.lit(0.0))).over(w).alias("revenue"),
    )
    return out.withColumn("avg_check", F.try_divide(F.col("revenue"), F.col("orders").cast("double"))).withColumn(
        "orders_per_visitor", F.try_divide(F.col("orders").cast("double"), F.col("visitors").cast("double"))
    )


def cumulative_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative visitors, orders, revenue, average check and orders per visitor
    for each test group by date."""
    return cumulative_metrics(*_inputs(spark, root))


_CUMULATIVE_SQL = """
dv AS (SELECT grp, visit_date AS date, count(DISTINCT visitor_id) AS v FROM test_visits GROUP BY 1, 2),
do_ AS (SELECT grp, order_date AS date, count(*) AS o, sum(revenue) AS r FROM test_orders GROUP BY 1, 2),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT visit_date AS d FROM test_visits UNION ALL SELECT order_date FROM test_orders)),
g AS (SELECT grp FROM test_visits UNION SELECT grp FROM test_orders),
sp AS (SELECT g.grp, CAST(x.date AS DATE) AS date FROM g, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS x(date)),
cm AS (
  SELECT sp.grp, sp.date,
    CAST(sum(coalesce(dv.v, 0)) OVER w AS BIGINT) AS visitors,
    CAST(sum(coalesce(do_.o, 0)) OVER w AS BIGINT) AS orders,
    sum(coalesce(do_.r, 0.0)) OVER w AS revenue
  FROM sp LEFT JOIN dv ON dv.grp = sp.grp AND dv.date = sp.date LEFT JOIN do_ ON do_.grp = sp.grp AND do_.date = sp.date
  WINDOW w AS (PARTITION BY sp.grp ORDER BY sp.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cmx AS (SELECT *, revenue / NULLIF(orders, 0) AS avg_check, orders / NULLIF(visitors, 0) AS orders_per_visitor FROM cm)"""

CUMULATIVE_TEST_METRICS_SQL = f"WITH {_CUMULATIVE_SQL}\nSELECT grp, date, visitors, orders, revenue, avg_check, orders_per_visitor FROM cmx\n"


def cumulative_relative_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Relative difference of B against A in cumulative average check and orders per
    visitor, by date; the last date is the uplift at the last measurement."""
    cm = cumulative_metrics(*_inputs(spark, root))
    wide = cm.groupBy("date").agg(
        *[F.max(F.when(F.col("grp") == g, F.col(c))).alias(f"{c}_{g}")
          for g in GROUPS for c in ("avg_check", "orders_per_visitor")]
    )
    return wide.select(
        "date",
        (F.try_divide(F.col("avg_check_B"), F.col("avg_check_A")) - 1).alias("check_uplift"),
        (F.try_divide(F.col("orders_per_visitor_B"), F.col("orders_per_visitor_A")) - 1).alias("conversion_uplift"),
    )


CUMULATIVE_RELATIVE_UPLIFT_SQL = f"""WITH {_CUMULATIVE_SQL},
wd AS (SELECT date,
  max(avg_check) FILTER (WHERE grp = 'A') AS ca, max(avg_check) FILTER (WHERE grp = 'B') AS cb,
  max(orders_per_visitor) FILTER (WHERE grp = 'A') AS oa, max(orders_per_visitor) FILTER (WHERE grp = 'B') AS ob
  FROM cmx GROUP BY date)
SELECT date, cb / NULLIF(ca, 0) - 1 AS check_uplift, ob / NULLIF(oa, 0) - 1 AS conversion_uplift FROM wd
"""

# ---------------------------------------------------------------------------
# Assignment checks
# ---------------------------------------------------------------------------


def visitors_in_both_groups(spark: SparkSession, root: str) -> DataFrame:
    """Visitors with rows in both groups, with their visit rows, orders and revenue."""
    visits, orders = _inputs(spark, root)
    # one pass: visit and order rows stacked, one aggregation per visitor
    rows = visits.select("visitor_id", "grp", F.lit(1).alias("v"), F.lit(0).alias("o"), F.lit(0.0).alias("r")).unionByName(
        orders.select("visitor_id", "grp", F.lit(0).alias("v"), F.lit(1).alias("o"), F.col("revenue").alias("r"))
    )
    per = rows.groupBy("visitor_id").agg(
        F.min("grp").alias("lo"), F.max("grp").alias("hi"),
        F.sum("v").cast("long").alias("visit_rows"), F.sum("o").cast("long").alias("orders"), F.sum("r").alias("revenue"),
    )
    return per.where(F.col("lo") != F.col("hi")).select("visitor_id", "visit_rows", "orders", "revenue")


_BOTH_SQL = """
both_ AS (SELECT visitor_id FROM (SELECT visitor_id, grp FROM test_visits UNION ALL SELECT visitor_id, grp FROM test_orders)
          GROUP BY visitor_id HAVING count(DISTINCT grp) > 1)"""

VISITORS_IN_BOTH_GROUPS_SQL = f"""WITH {_BOTH_SQL}
SELECT b.visitor_id,
  CAST((SELECT count(*) FROM test_visits v WHERE v.visitor_id = b.visitor_id) AS BIGINT) AS visit_rows,
  CAST((SELECT count(*) FROM test_orders o WHERE o.visitor_id = b.visitor_id) AS BIGINT) AS orders,
  coalesce((SELECT sum(revenue) FROM test_orders o WHERE o.visitor_id = b.visitor_id), 0.0) AS revenue
FROM both_ b
"""


def test_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per group against an even split, chi-square test with 1 degree of freedom."""
    return group_split(read_table(spark, root, "test_visits"))


def group_split(visits: DataFrame) -> DataFrame:
    """Visitors of each planned group against an even split; a group without visitors counts with 0."""
    per_visitor = visits.groupBy("visitor_id").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi"))
    excluded = per_visitor.where(F.col("lo") != F.col("hi")).agg(F.count(F.lit(1)).alias("excluded"))
    counts = (
        per_visitor.where(F.col("lo") == F.col("hi"))
        .groupBy(F.col("lo").alias("grp")).agg(F.count(F.lit(1)).alias("visitors"))
    )
    counts = for_each_name(counts, "grp", GROUPS, ["visitors"])
    total = counts.agg(F.sum("visitors").alias("_total"))
    j = attach_scalars(attach_scalars(counts, total), excluded)
    expected = F.col("_total") / 2.0
    everything = Window.partitionBy(F.lit(0))
    out = j.select(
        "grp", "visitors",
        F.try_divide(F.col("visitors"), F.col("_total")).alias("share"),
        F.sum(F.try_divide(F.pow(F.col("visitors") - expected, 2), expected)).over(everything).alias("chi2"),
        F.col("excluded").cast("long").alias("excluded"),
    )
    return out.withColumn("p", chi2_sf(F.col("chi2"), 1)).withColumn("balanced", F.col("p") >= 0.05).select(
        "grp", "visitors", "share", "chi2", "p", "balanced", "excluded"
    )


TEST_GROUP_SIZES_SQL = f"""
WITH pv AS (SELECT visitor_id, min(grp) AS lo, max(grp) AS hi FROM test_visits GROUP BY 1),
c AS (SELECT g.grp, count(pv.lo) AS visitors FROM (VALUES ('A'), ('B')) g(grp) LEFT JOIN pv ON lo = g.grp AND hi = lo GROUP BY 1),
t AS (SELECT sum(visitors) AS total FROM c),
x AS (SELECT sum(power(visitors - total / 2.0, 2) / (total / 2.0)) AS chi2 FROM c, t),
e AS (SELECT count(*) AS excluded FROM pv WHERE lo <> hi),
r AS (SELECT c.grp, CAST(c.visitors AS BIGINT) AS visitors, c.visitors / t.total AS share, x.chi2,
             {normal_two_sided_p_sql("sqrt(x.chi2)")} AS p, CAST(e.excluded AS BIGINT) AS excluded FROM c, t, x, e)
SELECT grp, visitors, share, chi2, p, p >= 0.05 AS balanced, excluded FROM r
"""

# ---------------------------------------------------------------------------
# Cleaning and the revenue decision
# ---------------------------------------------------------------------------


def consistent_rows(visits: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of visitors who appear in one group only."""
    both = both_groups_visitors(visits, orders)
    return visits.join(both, "visitor_id", "left_anti"), orders.join(both, "visitor_id", "left_anti")


def abnormal_visitors(visits: DataFrame, orders: DataFrame, q: float = 0.99) -> DataFrame:
    """Visitors with more orders than the q-quantile of order counts (among ordering
    visitors) or an order above the q-quantile of order revenue; both groups pooled."""
    visits, orders = consistent_rows(visits, orders)
    per_visitor = orders.groupBy("visitor_id", "grp").agg(
        F.count(F.lit(1)).alias("orders"), F.max("revenue").alias("top_revenue")
    )
    max_orders = exact_quantiles(per_visitor, "orders", {"max_orders": q}, small_domain=True).select("max_orders")
    max_revenue = exact_quantiles(orders, "revenue", {"max_revenue": q}).select("max_revenue")
    flagged = attach_scalars(attach_scalars(per_visitor, max_orders), max_revenue)
    too_many = F.col("orders") > F.col("max_orders")
    too_dear = F.col("top_revenue") > F.col("max_revenue")
    return flagged.where(too_many | too_dear).select(
        "visitor_id", "grp", F.col("orders").cast("long").alias("orders"), "top_revenue",
        F.when(too_many & too_dear, "both").when(too_many, "orders").otherwise("revenue").alias("reason"),
    )


def abnormal_test_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitors treated as abnormal before the cleaned comparison, with the reason."""
    return abnormal_visitors(*_inputs(spark, root))


_ABNORMAL_SQL = f"""{_BOTH_SQL},
ov AS (SELECT * FROM test_orders WHERE visitor_id NOT IN (SELECT visitor_id FROM both_)),
vv AS (SELECT * FROM test_visits WHERE visitor_id NOT IN (SELECT visitor_id FROM both_)),
pvo AS (SELECT visitor_id, grp, count(*) AS orders, max(revenue) AS top_revenue FROM ov GROUP BY 1, 2),
th AS (SELECT (SELECT quantile_cont(orders, 0.99) FROM pvo) AS max_orders, (SELECT quantile_cont(revenue, 0.99) FROM ov) AS max_revenue),
ab AS (SELECT pvo.*, orders > max_orders AS many, top_revenue > max_revenue AS dear FROM pvo, th
       WHERE orders > max_orders OR top_revenue > max_revenue)"""

ABNORMAL_TEST_VISITORS_SQL = f"""WITH {_ABNORMAL_SQL}
SELECT visitor_id, grp, CAST(orders AS BIGINT) AS orders, top_revenue,
       CASE WHEN many AND dear THEN 'both' WHEN many THEN 'orders' ELSE 'revenue' END AS reason FROM ab
"""


def revenue_decision(
    visits: DataFrame, orders: DataFrame, q: float = 0.99, alpha: float = 0.05, abnormal: DataFrame | None = None,
) -> DataFrame:
    """Mann-Whitney tests of orders per visitor (zeros included) and of average check,
    on raw data and with abnormal visitors (``abnormal``, computed if not given)
    removed."""
    abnormal = (abnormal if abnormal is not None else abnormal_visitors(visits, orders, q)).select("visitor_id")
    visits, orders = consistent_rows(visits, orders)
    group_visitors = visits.select("visitor_id", "grp").distinct()
    counts = group_visitors.join(
        orders.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("n_orders")), "visitor_id", "left"
    ).select("visitor_id", "grp", F.coalesce("n_orders", F.lit(0)).cast("double").alias("x"))
    checks = orders.select("visitor_id", "grp", F.col("revenue").alias("x"))
    samples = None
    for data, keep in (("raw", None), ("cleaned", abnormal)):
        for metric, frame in (("orders_per_visitor", counts), ("average_check", checks)):
            part = frame if keep is None else frame.join(keep, "visitor_id", "left_anti")
            part = part.select(F.lit(metric).alias("metric"), F.lit(data).alias("data"), "grp", "x")
            samples = part if samples is None else samples.unionByName(part)
    tests = mann_whitney(samples, "x", F.col("grp") == "A", by=["metric", "data"])
    means = samples.groupBy("metric", "data").agg(
        F.avg(F.when(F.col("grp") == "A", F.col("x"))).alias("mean_a"),
        F.avg(F.when(F.col("grp") == "B", F.col("x"))).alias("mean_b"),
    )
    return tests.join(means, ["metric", "data"]).select(
        "metric", "data", "n_a", "n_b", "mean_a", "mean_b",
        (F.try_divide(F.col("mean_b"), F.col("mean_a")) - 1).alias("rel_diff"),
        "p",
        F.coalesce(F.col("p") < alpha, F.lit(False)).alias("significant"),
    )


def revenue_test_decision(spark: SparkSession, root: str) -> DataFrame:
    """Decision table of the web-shop test: Mann-Whitney on raw and cleaned data.

    The visitors dropped as abnormal are written next to the decision."""
    visits, orders = _inputs(spark, root)
    folder = run_folder(spark, "revenue_test_decision")
    abnormal_visitors(visits, orders).write.mode("overwrite").parquet(f"{folder}/abnormal_visitors")
    abnormal = spark.read.parquet(f"{folder}/abnormal_visitors")
    revenue_decision(visits, orders, abnormal=abnormal).write.mode("overwrite").parquet(f"{folder}/decision")
    return spark.read.parquet(f"{folder}/decision")


def _revenue_sql() -> str:
    # U of A by pair counting over a value-level table: U = sum over values of
    # n_a(v) * (b values below v + half of b values equal to v).
    p = normal_two_sided_p_sql("z")
    return f"""WITH {_ABNORMAL_SQL},
gv AS (SELECT DISTINCT visitor_id, grp FROM vv),
cnt AS (SELECT gv.visitor_id, gv.grp, CAST(coalesce(o.n, 0) AS DOUBLE) AS x
        FROM gv LEFT JOIN (SELECT visitor_id, count(*) AS n FROM ov GROUP BY 1) o USING (visitor_id)),
smp AS (
  SELECT 'orders_per_visitor' AS metric, 'raw' AS data, grp, x FROM cnt
  UNION ALL SELECT 'average_check', 'raw', grp, revenue FROM ov
  UNION ALL SELECT 'orders_per_visitor', 'cleaned', grp, x FROM cnt WHERE visitor_id NOT IN (SELECT visitor_id FROM ab)
  UNION ALL SELECT 'average_check', 'cleaned', grp, revenue FROM ov WHERE visitor_id NOT IN (SELECT visitor_id FROM ab)
),
vc AS (SELECT metric, data, x, count(*) FILTER (WHERE grp = 'A') AS ca, count(*) FILTER (WHERE grp <> 'A') AS cb FROM smp GROUP BY 1, 2, 3),
vb AS (SELECT *, coalesce(sum(cb) OVER (PARTITION BY metric, data ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below_b FROM vc),
u AS (SELECT metric, data, CAST(sum(ca) AS DOUBLE) AS na, CAST(sum(cb) AS DOUBLE) AS nb, sum(ca * (below_b + 0.5 * cb)) AS u,
             sum(power(CAST(ca + cb AS DOUBLE), 3) - (ca + cb)) AS ties FROM vb GROUP BY 1, 2),
zz AS (SELECT *, na * nb / 12.0 * ((na + nb + 1) - ties / ((na + nb) * (na + nb - 1))) AS var FROM u),
z2 AS (SELECT *, CASE WHEN na > 0 AND nb > 0 AND var > 0 THEN greatest(abs(u - na * nb / 2.0) - 0.5, 0) / sqrt(var) END AS z FROM zz),
mn AS (SELECT metric, data, avg(x) FILTER (WHERE grp = 'A') AS mean_a, avg(x) FILTER (WHERE grp = 'B') AS mean_b FROM smp GROUP BY 1, 2)
SELECT z2.metric, z2.data, CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, mean_a, mean_b, mean_b / NULLIF(mean_a, 0) - 1 AS rel_diff,
       {p} AS p, coalesce({p} < 0.05, false) AS significant
FROM z2 JOIN mn USING (metric, data)
"""


REVENUE_TEST_DECISION_SQL = _revenue_sql()



def stop_rule(uplift: DataFrame, decision: DataFrame, days: int = 7, spread: float = 0.05, alpha: float = 0.05) -> DataFrame:
    """Whether a test can stop: the cumulative uplift of each metric must have stayed within
    ``spread`` over the last ``days`` dates, and both significance tests must have a result.

    ``uplift`` has a row per date, ``decision`` the tests on raw and cleaned data."""
    # one row per date: the last ones are found by date, whatever the order of the rows
    last = uplift.orderBy(F.col("date").desc()).limit(days)
    series = last.selectExpr("date", "stack(2, 'orders_per_visitor', conversion_uplift, 'average_check', check_uplift) AS (metric, uplift)")
    tests = decision.groupBy("metric").agg(
        F.max(F.when(F.col("data") == "raw", F.col("p"))).alias("p_raw"),
        F.max(F.when(F.col("data") == "cleaned", F.col("p"))).alias("p_cleaned"),
    )
    shape = series.groupBy("metric").agg(
        F.max_by("uplift", "date").alias("last_uplift"), F.min("uplift").alias("min_uplift"),
        F.max("uplift").alias("max_uplift"), F.count("uplift").alias("n"),
    )
    stable = F.coalesce((F.col("n") == days) & (F.col("max_uplift") - F.col("min_uplift") <= spread), F.lit(False))
    verdict = (
        F.when(~F.col("stable") | F.col("p_raw").isNull() | F.col("p_cleaned").isNull(), "continue")
        .when((F.col("p_raw") >= alpha) | (F.col("p_cleaned") >= alpha), "stop: no difference")
        .when(F.col("last_uplift") > 0, "stop: B better").otherwise("stop: A better")
    )
    both = Window.partitionBy(F.lit(0))
    return (
        shape.join(tests, "metric", "left").withColumn("stable", stable).withColumn("decision", verdict)
        .select("metric", "last_uplift", "min_uplift", "max_uplift", "stable", "p_raw", "p_cleaned", "decision",
                F.min(F.col("decision") != "continue").over(both).alias("can_stop"))
    )


def revenue_test_stop_rule(spark: SparkSession, root: str) -> DataFrame:
    """Can the web-shop test stop, and which group won?"""
    return stop_rule(cumulative_relative_uplift(spark, root), revenue_decision(*_inputs(spark, root)))


# ---------------------------------------------------------------------------
# Hypotheses
# ---------------------------------------------------------------------------


def hypothesis_priorities(spark: SparkSession, root: str) -> DataFrame:
    """ICE and RICE scores of the hypothesis backlog, with competition ranks."""
    h = read_table(spark, root, "hypotheses").withColumn("hypothesis", strip_ws("hypothesis")).distinct()
    ok = F.col("effort") != 0
    ice = F.when(ok, F.col("impact") * F.col("confidence") / F.col("effort").cast("double"))
    rice = F.when(ok, F.col("reach") * F.col("impact") * F.col("confidence") / F.col("effort").cast("double"))
    scored = h.withColumn("ice", ice).withColumn("rice", rice)

    def ranked(score: str):
        w = Window.orderBy(F.col(score).desc_nulls_last())
        return F.when(F.col(score).isNotNull(), F.rank().over(w)).cast("int")

    return scored.select(
        "hypothesis", "reach", "impact", "confidence", "effort", "ice", "rice",
        ranked("ice").alias("ice_rank"), ranked("rice").alias("rice_rank"),
    )


HYPOTHESIS_PRIORITIES_SQL = """
WITH h AS (SELECT DISTINCT regexp_replace(hypothesis, '^\\s+|\\s+$', '', 'g') AS hypothesis, reach, impact, confidence, effort FROM hypotheses),
s AS (SELECT *, CASE WHEN effort <> 0 THEN impact * confidence / CAST(effort AS DOUBLE) END AS ice,
                CASE WHEN effort <> 0 THEN reach * impact * confidence / CAST(effort AS DOUBLE) END AS rice FROM h)
SELECT hypothesis, reach, impact, confidence, effort, ice, rice,
  CAST(CASE WHEN ice IS NOT NULL THEN rank() OVER (ORDER BY ice DESC NULLS LAST) END AS INTEGER) AS ice_rank,
  CAST(CASE WHEN rice IS NOT NULL THEN rank() OVER (ORDER BY rice DESC NULLS LAST) END AS INTEGER) AS rice_rank
FROM s
"""
