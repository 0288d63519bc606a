"""Networks of people and firms: answers to questions, readers of authors, and funds
that invest together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.text import squeeze_ws, strip_ws
from prodlens.operators.funnels import SALTS, checkpointed
from prodlens.operators.prep import dedup_exact
from prodlens.operators.ranks import descending_rank, exact_quantiles
from prodlens.operators.relational import attach_scalars
from prodlens.sources import read_table

ANSWER_DAYS = 7


def answer_speed_by_tag(spark: SparkSession, root: str, days: int = ANSWER_DAYS) -> DataFrame:
    """Per topic: questions, how many got another user's answer in time, and how fast.

    Questions too young to have had the whole time are left out.  One question may draw a
    large share of all answers, so answers are dealt over salted copies of the questions."""
    posts = read_table(spark, root, "posts")
    limit = F.make_dt_interval(F.lit(days))
    newest = posts.agg(F.max("created_at").alias("newest"))
    questions = attach_scalars(posts.where("kind = 'question'"), newest).where(F.col("created_at") <= F.col("newest") - limit)
    questions = questions.select("post_id", F.col("user_id").alias("asker"), F.col("created_at").alias("asked"), "tags")
    answers = posts.where("kind = 'answer'").select(
        F.col("parent_id").alias("post_id"), "user_id", "created_at", F.pmod(F.xxhash64("post_id"), F.lit(SALTS)).alias("salt")
    )
    copies = questions.select("post_id", "asker", "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    first = (
        answers.join(copies, ["post_id", "salt"])
        .where((F.col("created_at") >= F.col("asked")) & (F.col("created_at") <= F.col("asked") + limit))
        .where(F.coalesce(F.col("user_id") != F.col("asker"), F.lit(True)))
        .groupBy("post_id", "salt").agg(F.min("created_at").alias("answered"))
        .groupBy("post_id").agg(F.min("answered").alias("answered"))
    )
    hours = F.expr("timestampdiff(MICROSECOND, asked, answered)") / 3_600_000_000
    tags = F.array_distinct(F.transform(F.filter("tags", lambda t: t.isNotNull()), lambda t: F.lower(strip_ws(t))))
    tagged = checkpointed(questions.join(first, "post_id", "left").select(F.explode_outer(tags).alias("tag"), hours.alias("hours")))
    counts = tagged.groupBy("tag").agg(
        F.count("*").alias("questions"), F.count("hours").alias("answered"), (F.count("hours") / F.count("*")).alias("answered_share")
    )
    speed = exact_quantiles(tagged, "hours", {"median_hours": 0.5, "q3_hours": 0.75}, by=["tag"]).drop("n").withColumnRenamed("tag", "topic")
    return counts.join(speed, F.col("tag").eqNullSafe(F.col("topic")), "left").drop("topic")


ANSWER_SPEED_BY_TAG_SQL = r"""
WITH q AS (SELECT post_id, user_id, created_at, tags FROM posts WHERE kind = 'question' AND created_at <= (SELECT max(created_at) FROM posts) - INTERVAL 7 DAY),
f AS (SELECT q.post_id, min(a.created_at) AS answered FROM q JOIN posts a ON a.kind = 'answer' AND a.parent_id = q.post_id
      WHERE a.created_at >= q.created_at AND a.created_at <= q.created_at + INTERVAL 7 DAY AND (a.user_id <> q.user_id OR a.user_id IS NULL OR q.user_id IS NULL) GROUP BY 1),
t AS (SELECT post_id, list_distinct(list_transform(list_filter(tags, lambda t: t IS NOT NULL), lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g')))) AS tags FROM q),
u AS (SELECT post_id, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag FROM t),
h AS (SELECT u.tag, epoch_us(f.answered - q.created_at) / 3600000000.0 AS hours FROM u JOIN q USING (post_id) LEFT JOIN f USING (post_id))
SELECT tag, count(*) AS questions, count(hours) AS answered, count(hours) / count(*) AS answered_share,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.75) AS q3_hours FROM h GROUP BY tag
"""


def author_ratings(spark: SparkSession, root: str, min_ratings: int = 50) -> DataFrame:
    """Books, readers, ratings and mean rating per author, ranked if rated often enough.

    A reader's latest rating of a book counts; names compare without case or extra blanks."""
    given = read_table(spark, root, "book_ratings").where("rating is not null").select("reader_id", "book_id", "rated_at", "rating_id", "rating", "authors")
    latest = dedup_exact(given, ["reader_id", "book_id"], [F.col("rated_at"), F.col("rating_id")], last=True)
    names = F.array_distinct(F.filter(F.transform("authors", lambda a: F.lower(squeeze_ws(a))), lambda a: a != ""))
    rated = latest.select("reader_id", "book_id", "rating", F.explode(names).alias("author")).groupBy("author").agg(
        F.count_distinct("book_id").alias("books"), F.count_distinct("reader_id").alias("readers"),
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"),
    )
    rated = checkpointed(rated.withColumn("ranked_by", F.when(F.col("ratings") >= min_ratings, F.col("mean_rating"))))
    return descending_rank(rated, "ranked_by").drop("ranked_by")


AUTHOR_RATINGS_SQL = r"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY reader_id, book_id ORDER BY rated_at DESC, rating_id DESC) AS place FROM book_ratings WHERE rating IS NOT NULL),
a AS (SELECT rating_id, reader_id, book_id, rating, unnest(authors) AS author FROM l WHERE place = 1),
n AS (SELECT DISTINCT rating_id, reader_id, book_id, rating, lower(regexp_replace(regexp_replace(author, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS author FROM a WHERE author IS NOT NULL),
g AS (SELECT author, count(DISTINCT book_id) AS books, count(DISTINCT reader_id) AS readers, count(*) AS ratings, avg(rating) AS mean_rating FROM n WHERE author <> '' GROUP BY 1)
SELECT *, CASE WHEN ratings >= 50 THEN CAST(rank() OVER (ORDER BY CASE WHEN ratings >= 50 THEN mean_rating END DESC NULLS LAST) AS INTEGER) END AS rank FROM g
"""


def fund_coinvestments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of funds that took part in the same rounds, and what came of the start-ups.

    Only funds of one round are paired, so the pairs grow with the size of rounds."""
    rows = read_table(spark, root, "fund_investments").where("fund_id is not null")
    parts = rows.groupBy("round_id", "fund_id", "startup_id").agg(
        F.max(F.coalesce(F.col("status").isin("acquired", "ipo"), F.lit(False))).alias("exit"),
        F.min("invested_on").alias("first_on"), F.max("invested_on").alias("last_on"),
    )
    takes_part = parts.select("round_id", "fund_id").distinct()
    pairs = takes_part.withColumnRenamed("fund_id", "fund_a").join(takes_part.withColumnRenamed("fund_id", "fund_b"), "round_id").where("fund_a < fund_b")
    shared = pairs.withColumn("fund_id", F.explode(F.array("fund_a", "fund_b"))).join(parts, ["round_id", "fund_id"]).groupBy("fund_a", "fund_b").agg(
        F.count_distinct("round_id").alias("rounds"), F.count_distinct("startup_id").alias("startups"),
        F.count_distinct(F.when(F.col("exit"), F.col("startup_id"))).alias("exits"),
        F.min("first_on").alias("first_on"), F.max("last_on").alias("last_on"),
    )
    own = takes_part.groupBy("fund_id").agg(F.count("*").alias("own"))
    both = shared.join(own.toDF("fund_a", "own_a"), "fund_a").join(own.toDF("fund_b", "own_b"), "fund_b")
    return both.select(
        "fund_a", "fund_b", "rounds", "startups", "exits", "first_on", "last_on",
        (F.col("rounds") / (F.col("own_a") + F.col("own_b") - F.col("rounds"))).alias("overlap"),
    )


FUND_COINVESTMENTS_SQL = """
WITH i AS (SELECT * FROM fund_investments WHERE fund_id IS NOT NULL),
p AS (SELECT DISTINCT a.round_id, a.fund_id AS fund_a, b.fund_id AS fund_b FROM i a JOIN i b ON a.round_id = b.round_id AND a.fund_id < b.fund_id),
s AS (SELECT p.fund_a, p.fund_b, count(DISTINCT p.round_id) AS rounds, count(DISTINCT i.startup_id) AS startups,
             count(DISTINCT i.startup_id) FILTER (WHERE i.status IN ('acquired', 'ipo')) AS exits, min(i.invested_on) AS first_on, max(i.invested_on) AS last_on
      FROM p JOIN i ON i.round_id = p.round_id AND i.fund_id IN (p.fund_a, p.fund_b) GROUP BY 1, 2),
n AS (SELECT fund_id, count(DISTINCT round_id) AS own FROM i GROUP BY 1)
SELECT s.*, s.rounds / (a.own + b.own - s.rounds) AS overlap FROM s JOIN n a ON a.fund_id = s.fund_a JOIN n b ON b.fund_id = s.fund_b
"""
