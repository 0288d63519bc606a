"""Reports written in SQL over relational tables: activity of a question-and-answer
service, slices of a book database and venture-fund activity.

Each report is one Spark SQL text whose tables are bound to DataFrames at run
time, so the same report runs over Parquet, JDBC or any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.sources import read_table, run_sql

# posts(post_id, user_id, ts, score)
POST_ACTIVITY_REPORT = """
WITH p AS (
  SELECT CAST(date_trunc(:unit, ts) AS DATE) AS period, user_id, post_id, score FROM {posts}
),
first_post AS (SELECT user_id, min(period) AS first_period FROM p GROUP BY user_id),
per AS (
  SELECT p.period, count(*) AS posts, count(DISTINCT p.user_id) AS authors,
         count(DISTINCT CASE WHEN f.first_period = p.period THEN p.user_id END) AS new_authors,
         avg(p.score) AS mean_score
  FROM p LEFT JOIN first_post f ON f.user_id = p.user_id
  GROUP BY p.period
)
SELECT period, posts, authors, new_authors, try_divide(posts, authors) AS posts_per_author, mean_score,
       try_divide(posts, CASE WHEN follows THEN last_posts END) - 1 AS posts_growth,
       try_divide(authors, CASE WHEN follows THEN last_authors END) - 1 AS authors_growth
FROM (
  SELECT *, lag(posts) OVER w AS last_posts, lag(authors) OVER w AS last_authors,
         lag(period) OVER w = CAST(date_trunc(:unit, date_sub(period, 1)) AS DATE) AS follows
  FROM per WINDOW w AS (ORDER BY period)
)
"""


def post_activity_report(spark: SparkSession, posts: DataFrame, unit: str = "day") -> DataFrame:
    """Posts, authors, new authors, posts per author, mean score and growth per period.

    Growth compares with the period just before; after a gap it is NULL.  Posts without an
    author count as posts only."""
    return run_sql(spark, POST_ACTIVITY_REPORT, {"posts": posts}, {"unit": unit})


def post_activity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity of the question-and-answer service."""
    posts = read_table(spark, root, "posts").withColumnRenamed("created_at", "ts")
    return post_activity_report(spark, posts, "day")


POST_ACTIVITY_METRICS_SQL = """
WITH p AS (SELECT CAST(created_at AS DATE) AS period, user_id, score FROM posts),
f AS (SELECT user_id, min(period) AS first_period FROM p GROUP BY 1),
d AS (SELECT period, count(*) AS posts, count(DISTINCT user_id) AS authors, avg(score) AS mean_score FROM p GROUP BY 1),
n AS (SELECT first_period AS period, count(*) AS new_authors FROM f WHERE user_id IS NOT NULL GROUP BY 1)
SELECT d.period, d.posts, d.authors, coalesce(n.new_authors, 0) AS new_authors, d.posts / NULLIF(d.authors, 0) AS posts_per_author, d.mean_score,
       d.posts / b.posts - 1 AS posts_growth, d.authors / NULLIF(b.authors, 0) - 1 AS authors_growth
FROM d LEFT JOIN n USING (period) LEFT JOIN d b ON b.period = d.period - 1
"""

# books(book_id, title, publisher, pages); ratings(book_id, user_id, rating)
BOOK_CATALOG_REPORT = """
WITH r AS (
  SELECT book_id, count(rating) AS ratings, count(DISTINCT user_id) AS readers, avg(rating) AS mean_rating
  FROM {ratings} GROUP BY book_id
),
b AS (
  SELECT bk.book_id, bk.title, bk.publisher, bk.pages, coalesce(r.ratings, 0) AS ratings, r.readers, r.mean_rating
  FROM {books} bk LEFT JOIN r ON r.book_id = bk.book_id
),
best AS (
  SELECT publisher, max_by(title, struct(mean_rating, -book_id)) AS best_title
  FROM b WHERE ratings >= :min_ratings GROUP BY publisher
)
SELECT b.publisher, count(*) AS titles, count_if(b.pages > :long_pages) AS long_titles,
       count_if(b.ratings >= :min_ratings) AS rated_titles, sum(b.ratings) AS ratings,
       try_divide(sum(b.mean_rating * b.ratings), sum(b.ratings)) AS mean_rating, any_value(best.best_title) AS best_title
FROM b LEFT JOIN best ON best.publisher <=> b.publisher
GROUP BY b.publisher
HAVING count(*) >= :min_titles
"""


def book_catalog_report(
    spark: SparkSession, books: DataFrame, ratings: DataFrame,
    min_ratings: int = 5, long_pages: int = 300, min_titles: int = 1,
) -> DataFrame:
    """Per publisher: titles, long titles, titles with enough ratings, ratings, mean
    rating and the best-rated title among those with at least ``min_ratings``."""
    return run_sql(
        spark, BOOK_CATALOG_REPORT, {"books": books, "ratings": ratings},
        {"min_ratings": min_ratings, "long_pages": long_pages, "min_titles": min_titles},
    )


def book_catalog_slices(spark: SparkSession, root: str) -> DataFrame:
    """The book catalogue per publisher; a rating of a book that is gone has no details."""
    rated = read_table(spark, root, "book_ratings")
    books = rated.groupBy("book_id").agg(*[F.max(c).alias(c) for c in ("title", "publisher", "pages")])
    return book_catalog_report(spark, books, rated.withColumnRenamed("reader_id", "user_id"))


BOOK_CATALOG_SLICES_SQL = """
WITH b AS (SELECT book_id, max(title) AS title, max(publisher) AS publisher, max(pages) AS pages, count(rating) AS ratings, avg(rating) AS mean_rating
           FROM book_ratings GROUP BY 1),
best AS (SELECT publisher, title, row_number() OVER (PARTITION BY publisher ORDER BY mean_rating DESC, book_id) AS place FROM b WHERE ratings >= 5),
t AS (SELECT publisher, count(*) AS titles, count(*) FILTER (WHERE pages > 300) AS long_titles, count(*) FILTER (WHERE ratings >= 5) AS rated_titles,
             CAST(sum(ratings) AS BIGINT) AS ratings, sum(mean_rating * ratings) / NULLIF(sum(ratings), 0) AS mean_rating FROM b GROUP BY 1)
SELECT t.*, best.title AS best_title FROM t LEFT JOIN best ON best.publisher IS NOT DISTINCT FROM t.publisher AND best.place = 1
"""

# investments(fund, round_id, startup_id, ts, amount, status)
FUND_ACTIVITY_BY_YEAR = """
WITH y AS (
  SELECT fund, year(ts) AS year, count(*) AS deals, count(DISTINCT round_id) AS rounds, count(DISTINCT startup_id) AS startups,
         count(DISTINCT CASE WHEN status IN ('acquired', 'ipo') THEN startup_id END) AS exits, sum(amount) AS amount, avg(amount) AS mean_deal
  FROM {investments} GROUP BY fund, year(ts)
)
SELECT fund, year, deals, rounds, startups, exits, amount, mean_deal, prev_amount, try_divide(amount, prev_amount) - 1 AS amount_growth
FROM (
  SELECT *, CASE WHEN lag(year) OVER w = year - 1 THEN lag(amount) OVER w END AS prev_amount
  FROM y WINDOW w AS (PARTITION BY fund ORDER BY year)
)
"""


def fund_activity(spark: SparkSession, investments: DataFrame) -> DataFrame:
    """Deals, rounds, start-ups, exits so far, amount and mean disclosed deal per fund and
    year, with growth over the year just before (NULL after a year without deals)."""
    return run_sql(spark, FUND_ACTIVITY_BY_YEAR, {"investments": investments})


def fund_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly activity of each venture fund."""
    parts = read_table(spark, root, "fund_investments").withColumnsRenamed({"fund_id": "fund", "invested_on": "ts"})
    return fund_activity(spark, parts)


FUND_ACTIVITY_REPORT_SQL = """
WITH y AS (SELECT fund_id AS fund, CAST(year(invested_on) AS INTEGER) AS year, count(*) AS deals, count(DISTINCT round_id) AS rounds,
                  count(DISTINCT startup_id) AS startups, count(DISTINCT startup_id) FILTER (WHERE status IN ('acquired', 'ipo')) AS exits,
                  sum(amount) AS amount, avg(amount) AS mean_deal FROM fund_investments GROUP BY 1, 2)
SELECT y.*, b.amount AS prev_amount, y.amount / NULLIF(b.amount, 0) - 1 AS amount_growth
FROM y LEFT JOIN y b ON b.fund IS NOT DISTINCT FROM y.fund AND b.year = y.year - 1
"""

# investments(fund_id, invested_on, status, round_id, startup_id, amount)
FUND_SUBTOTALS = """
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(fund_id) = 0 THEN 'fund' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
                                 CASE WHEN grouping(status) = 0 THEN 'status' END), ''), 'total') AS level,
       fund_id, year, status, count(*) AS investments, count(DISTINCT round_id) AS rounds, count(DISTINCT startup_id) AS startups, sum(amount) AS amount
FROM (SELECT *, year(invested_on) AS year FROM {investments})
GROUP BY CUBE (fund_id, year, status)
"""


def fund_subtotals(spark: SparkSession, investments: DataFrame) -> DataFrame:
    """Investments over every combination of fund, year and the start-up's status.

    ``level`` names the dimensions that a row fixes, so that a subtotal over all funds differs
    from the investments whose fund is unknown."""
    return run_sql(spark, FUND_SUBTOTALS, {"investments": investments})


def fund_report_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Venture investments by fund, year and outcome, with all subtotals."""
    return fund_subtotals(spark, read_table(spark, root, "fund_investments"))


FUND_REPORT_SUBTOTALS_SQL = "WITH f AS (SELECT *, CAST(year(invested_on) AS INTEGER) AS year FROM fund_investments)" + " UNION ALL".join(
    f"""
SELECT '{"+".join(d.removesuffix("_id") for d in fixed) or "total"}' AS level,
       {", ".join(d if d in fixed else f"NULL AS {d}" for d in ("fund_id", "year", "status"))},
       count(*) AS investments, count(DISTINCT round_id) AS rounds, count(DISTINCT startup_id) AS startups, sum(amount) AS amount
FROM f{" GROUP BY " + ", ".join(fixed) if fixed else " HAVING count(*) > 0"}"""
    for fixed in ([], ["fund_id"], ["year"], ["status"], ["fund_id", "year"], ["fund_id", "status"], ["year", "status"], ["fund_id", "year", "status"])
)
