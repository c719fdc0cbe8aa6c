"""Demographics: distinct users per profile cell and the roll-ups drawn from it.

The cube is the distinct count of users per (age band, gender, OS, country,
city) cell over all activity, with no date cutoff.  Profiles are taken as
sent, so a user whose profile changed (a move, a new phone, a birthday) is
counted once in each of its cells, and the roll-ups, which add cells up, can
count it more than once.  ``demographic_unique_users`` gives the
once-per-category alternative.

Spark plans each distinct count as an aggregate on (cell, user) followed by a
count per cell, both with map-side partial aggregation, so a heavy user's
millions of rows collapse before the shuffle.  The roll-ups read the cube,
which is small, never the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.labels import percent_label
from feedlens.functions.profile import age_band, gender_label
from feedlens.functions.topk import gathered, sorted_small, top_n

CELL = ["age_band", "gender_label", "os", "country", "city"]


def _cells(activity: DataFrame, *extra: str) -> DataFrame:
    return activity.select(
        *extra, age_band().alias("age_band"), gender_label().alias("gender_label"),
        "os", "country", "city", "user_id")


def demographic_cube(activity: DataFrame) -> DataFrame:
    """Distinct users per profile cell, user 0 included; null os, country or city is a value of its own."""
    return (_cells(activity).groupBy(*CELL)
            .agg(F.count_distinct("user_id").alias("users")))


def cell_users(activity: DataFrame) -> DataFrame:
    """Distinct (cell, user) pairs, each with ``users`` = 1: a finer input for the roll-ups.

    Summing ``users`` over these pairs gives the same totals as summing the
    cube, since a cell's distinct count is its number of pairs; rolling up
    from the pairs skips the cube's own shuffle when only a roll-up is wanted.
    """
    return _cells(activity).distinct().withColumn("users", F.lit(1).cast("bigint"))


def demographic_cube_by_service(activity: DataFrame) -> DataFrame:
    """The demographic cube computed separately for the feed and for the messenger."""
    return (_cells(activity, "service").groupBy("service", *CELL)
            .agg(F.count_distinct("user_id").alias("users")))


def city_names(activity: DataFrame) -> DataFrame:
    """Cities whose names differ only in case or outer spaces, merged within their country.

    ``city`` is the most frequent spelling without outer spaces, ties going to
    the smallest; ``spellings`` counts the values as sent.  A null country is
    one of its own; rows without a city are left out.
    """
    name = F.trim("city")
    sent = (activity.where(F.col("city").isNotNull()).groupBy("country", "city", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("key", F.lower(name)))
    spelled = (sent.groupBy("country", "key", "city").agg(F.sum("n").alias("n"))
               .groupBy("country", "key", name.alias("name")).agg(F.sum("n").alias("n"), F.count("city").alias("spellings"))
               .groupBy(F.col("country").alias("in"), F.col("key").alias("of")).agg(
                   F.min(F.struct((-F.col("n")).alias("rarity"), "name")).alias("best"),
                   F.sum("spellings").cast("bigint").alias("spellings"), F.sum("n").cast("bigint").alias("events")))
    users = sent.select("country", "key", "user_id").distinct().groupBy("country", "key").agg(F.count("user_id").alias("users"))
    return (spelled.join(users, F.col("in").eqNullSafe(F.col("country")) & (F.col("of") == F.col("key")))
            .select("country", F.col("best.name").alias("city"), "spellings", "events", "users"))


def _dimension_rows(df: DataFrame, dims: dict[str, str], *carry: str) -> DataFrame:
    """Unpivot: one row per (dimension, category) of each input row, nulls dropped."""
    return df.select(
        F.inline(F.array(*[
            F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("string").alias("category"))
            for dim, col in dims.items()])),
        *carry,
    ).where(F.col("category").isNotNull())


BREAKDOWN_DIMENSIONS = {"gender": "gender_label", "age": "age_band", "os": "os"}


def demographic_breakdown(cube: DataFrame) -> DataFrame:
    """Users and shares by gender, by age band and by OS, summed from the cube.

    ``share`` divides by the dimension's total; cells with a null OS are left
    out of the OS dimension.  The window runs over the handful of categories.
    """
    rows = _dimension_rows(cube, BREAKDOWN_DIMENSIONS, "users")
    summed = gathered(rows.groupBy("dimension", "category").agg(F.sum("users").alias("users")))
    total = F.sum("users").over(Window.partitionBy("dimension"))
    return (summed.withColumn("total", total)
            .select("dimension", "category", F.col("users").cast("bigint").alias("users"),
                    (F.col("users") / F.col("total")).alias("share"),
                    percent_label("users", "total").alias("share_label"))
            .transform(sorted_small("dimension", "category")))


def top_locations(cube: DataFrame, dim: str, n: int = 15) -> DataFrame:
    """The ``n`` largest non-null values of ``dim`` by summed cube users, ties by name ascending.

    Names are compared exactly as stored; a city name found in two countries
    is one city.
    """
    summed = (cube.where(F.col(dim).isNotNull())
              .groupBy(dim).agg(F.sum("users").cast("bigint").alias("users")))
    return top_n(summed, n, [F.desc("users"), F.asc(dim)]).select(dim, "users")


def top_countries(cube: DataFrame, n: int = 15) -> DataFrame:
    return top_locations(cube, "country", n)


def top_cities(cube: DataFrame, n: int = 15) -> DataFrame:
    return top_locations(cube, "city", n)


UNIQUE_DIMENSIONS = {"gender": "gender_label", "age": "age_band", "os": "os",
                     "country": "country", "city": "city"}


def demographic_unique_users(activity: DataFrame) -> DataFrame:
    """Distinct users per category of each dimension, counting a user once per category.

    Rows are first reduced to distinct (cell, user), combined map-side, and
    only then unpivoted into the five dimensions.
    """
    user_cells = _cells(activity).distinct()
    rows = _dimension_rows(user_cells, UNIQUE_DIMENSIONS, "user_id")
    return rows.groupBy("dimension", "category").agg(F.count_distinct("user_id").alias("users"))


_CELL_SQL = """
    CASE WHEN age < 20 THEN '0-19' WHEN age < 25 THEN '20-24' WHEN age < 30 THEN '25-29'
         WHEN age < 35 THEN '30-34' WHEN age < 40 THEN '35-39' ELSE '40+' END AS age_band,
    CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender_label,
    os, country, city"""

DEMOGRAPHIC_UNIQUE_USERS_SQL = f"""
WITH a AS (
    SELECT user_id, gender, age, os, country, city FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT user_id, gender, age, os, country, city FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), c AS (SELECT user_id, {_CELL_SQL} FROM a),
r AS (
    SELECT 'gender' AS dimension, gender_label AS category, user_id FROM c
    UNION ALL SELECT 'age', age_band, user_id FROM c
    UNION ALL SELECT 'os', os, user_id FROM c
    UNION ALL SELECT 'country', country, user_id FROM c
    UNION ALL SELECT 'city', city, user_id FROM c
)
SELECT dimension, category, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM r WHERE category IS NOT NULL GROUP BY dimension, category ORDER BY dimension, category
"""

CITY_NAMES_SQL = """
WITH a AS (
    SELECT user_id, country, city FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL AND city IS NOT NULL
    UNION ALL SELECT user_id, country, city FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL AND city IS NOT NULL
), n AS (SELECT country, lower(trim(city)) AS key, trim(city) AS name, count(*) AS n FROM a GROUP BY ALL),
b AS (SELECT country, key, name FROM n QUALIFY row_number() OVER (PARTITION BY country, key ORDER BY n DESC, name) = 1)
SELECT a.country, b.name AS city, count(DISTINCT a.city) AS spellings, count(*) AS events, count(DISTINCT user_id) AS users
FROM a JOIN b ON a.country IS NOT DISTINCT FROM b.country AND lower(trim(a.city)) = b.key GROUP BY a.country, b.key, b.name
"""
