"""DuckDB reference queries that the tests use to verify the build, refresh and dashboard jobs."""

from reelmart.sources.schemas import STAGING_TABLES
from reelmart.sources.sql import LOAD_QUARANTINE, UPLOADS_AS_STAGING
from reelmart.star import sql as star

_STAR_COLUMNS = {
    "dim_movies": "movie_id title year date_published duration country worldwide_gross_income languages "
    "production_company",
    "dim_directors": "director_id name date_of_birth height",
    "dim_genres": "genre_id genre",
    "dim_roles": "role_id role_name actor_name date_of_birth height",
    "dim_date": "date_id day month year",
    "fact_ratings": "rating_id rating dim_genres_genre_id dim_movies_movie_id dim_date_date_id "
    "dim_directors_director_id dim_roles_role_id",
}

WITH_STAR = f"""
WITH dim_movies AS ({star.DIM_MOVIES}), dim_directors AS ({star.DIM_DIRECTORS}), dim_genres AS ({star.DIM_GENRES}),
dim_roles AS ({star.DIM_ROLES}), dim_date AS ({star.DIM_DATE}), fact_ratings AS MATERIALIZED ({star.FACT_RATINGS})
"""

ETL_CSV_TO_STAR = f"{UPLOADS_AS_STAGING} {star.FACT_RATINGS}"

STAR_FROM_STAGING = WITH_STAR + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, columns in _STAR_COLUMNS.items() for column in columns.split())

RECLAIM_STORAGE = WITH_STAR + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {table in _STAR_COLUMNS} AS is_readable,
        if(is_readable, row_count, 0) AS rows_in_storage
    FROM {table}
    """ for table in [*[staging.name for staging in STAGING_TABLES], *_STAR_COLUMNS])

# Valid reasons for excluding a staged row from the star schema. Any row that matches none of them must be present.
_FILM_LOSSES = """
WHEN movie_id NOT IN (SELECT id FROM movies_staging WHERE id IS NOT NULL) THEN 'unknown_film'
WHEN movie_id NOT IN (SELECT movie_id FROM ratings_staging WHERE movie_id IS NOT NULL) THEN 'unrated_film'
"""
_CREDIT_LOSSES = f"""
WHEN movie_id IS NULL OR name_id IS NULL THEN 'null_key' {_FILM_LOSSES}
WHEN name_id NOT IN (SELECT id FROM names_staging WHERE id IS NOT NULL) THEN 'unknown_person'
"""
_LOSSES = {
    "movies_staging": "WHEN false THEN NULL",
    "names_staging": """
        WHEN id IS NULL THEN 'null_key'
        WHEN (id IN (SELECT name_id FROM director_mapping_staging UNION SELECT name_id FROM role_mapping_staging))
            IS NOT TRUE THEN 'uncredited'
    """,
    "ratings_staging": f"WHEN movie_id IS NULL THEN 'null_key' {_FILM_LOSSES}",
    "genres_staging": f"WHEN movie_id IS NULL OR genre IS NULL THEN 'null_key' {_FILM_LOSSES}",
    "director_mapping_staging": _CREDIT_LOSSES,
    "role_mapping_staging": _CREDIT_LOSSES,
}

RECONCILE_STAR = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, outcome, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
    FROM (SELECT staged AS whole, CASE {exclusions} ELSE 'kept' END AS outcome FROM {table} staged) GROUP BY outcome
    """ for table, exclusions in _LOSSES.items())

ETL_RESUME_AFTER_STOP = WITH_STAR + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {run_number}::BIGINT AS written_in_run, count(*) AS row_count FROM {table}"
    for table, run_number in zip(_STAR_COLUMNS, [1, 1, 1, 2, 2, 2])
)

DASHBOARD_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, row_number() OVER (ORDER BY amount DESC, label) AS place, label, amount
    FROM ({report_sql}) chart (label, amount)
    """
    for name, report_sql in {
        "top_countries": star.TOP_COUNTRIES,
        "longest_movies": star.LONGEST_MOVIES,
        "top_usd_revenue": star.TOP_USD_REVENUE,
        "tallest_directors": star.TALLEST_DIRECTORS,
        "most_prolific_directors": star.MOST_PROLIFIC_DIRECTORS,
    }.items()
)

CHECK_FACT_KEYS = WITH_STAR + " UNION ALL ".join(
    f"""
    SELECT '{table}_{key}' AS column_name, count(*) AS fact_rows, count(*) - count({table}_{key}) AS null_keys,
        (SELECT count({table}_{key}) FROM fact_ratings ANTI JOIN {table} ON {table}_{key} = {key}) AS dangling_keys,
        (SELECT count(DISTINCT {key}) FROM {table} SEMI JOIN fact_ratings ON {table}_{key} = {key}) AS used_members,
        (SELECT count(DISTINCT {key}) FROM {table} ANTI JOIN fact_ratings ON {table}_{key} = {key}) AS unused_members
    FROM fact_ratings
    """
    for table, columns in _STAR_COLUMNS.items()
    if table != "fact_ratings"
    for key in columns.split()[:1]
)

STAR_GENRE_YEAR_SUMMARY = f"""
{WITH_STAR}
SELECT genre, year AS release_year, count(*) AS fact_rows, count(DISTINCT dim_movies_movie_id) AS film_count,
    count(DISTINCT dim_directors_director_id) AS director_count, count(DISTINCT dim_roles_role_id) AS performer_count,
    avg(rating) AS row_mean_rating, avg(rating) FILTER (copy = 1) AS film_mean_rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY genre, year, dim_movies_movie_id, rating) AS copy
    FROM fact_ratings JOIN dim_genres ON dim_genres_genre_id = genre_id JOIN dim_date ON dim_date_date_id = date_id
)
GROUP BY genre, year
"""

REFRESH_DIM_MOVIES = f"""
SELECT *, false AS is_new FROM ({star.DIM_MOVIES})
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, delivered_on), true
FROM movie_updates ANTI JOIN movies_staging USING (id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_on, update_id) = 1
"""

REFRESH_DIM_GENRES = f"""
WITH stored AS ({star.DIM_GENRES})
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY genre), genre, true
FROM (SELECT genre FROM mapping_updates WHERE bridge = 'genre' AND genre IS NOT NULL EXCEPT SELECT genre FROM stored)
"""

REFRESH_DIM_DATE = """
SELECT date_id, day(date_id) AS day, month(date_id) AS month, year(date_id) AS year, bool_and(delivered) AS is_new
FROM (
    SELECT date_published AS date_id, false AS delivered FROM movies_staging
    UNION ALL SELECT date_published, true FROM movie_updates
)
WHERE date_id IS NOT NULL GROUP BY date_id
"""

REFRESH_PEOPLE = """
SELECT DISTINCT id, name, date_of_birth, height, NULL AS update_id FROM names_staging ANTI JOIN name_updates USING (id)
UNION ALL
SELECT id, name, date_of_birth, height, update_id FROM name_updates WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
"""

UPSERT_RATINGS = """
SELECT DISTINCT *, NULL AS update_id FROM ratings_staging ANTI JOIN rating_updates USING (movie_id)
UNION ALL
SELECT movie_id, avg_rating, total_votes, median_rating, update_id FROM rating_updates WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
"""


def _with_deliveries_applied(query: str) -> str:
    """Wrap a query so that it reads the staging tables with all deliveries applied."""
    return f"""
    WITH genre_keys AS ({REFRESH_DIM_GENRES}), films AS ({REFRESH_DIM_MOVIES}), people AS ({REFRESH_PEOPLE}),
    ratings AS ({UPSERT_RATINGS}),
    genre_links AS (FROM genres_staging UNION SELECT movie_id, genre FROM mapping_updates WHERE bridge = 'genre'),
    director_links AS (
        FROM director_mapping_staging UNION SELECT movie_id, name_id FROM mapping_updates WHERE bridge = 'director'
    ),
    cast_links AS (
        FROM role_mapping_staging UNION SELECT movie_id, name_id, category FROM mapping_updates WHERE bridge = 'role'
    )
    FROM (
        WITH movies_staging AS (SELECT movie_id AS id, date_published FROM films), names_staging AS (FROM people),
        ratings_staging AS (FROM ratings), genres_staging AS (FROM genre_links),
        director_mapping_staging AS (FROM director_links), role_mapping_staging AS (FROM cast_links)
        {query}
    )
    """


def _with_change_type(dimension_sql: str, key: str) -> str:
    return f"""
    WITH stored AS ({dimension_sql}), refreshed AS ({_with_deliveries_applied(dimension_sql)})
    SELECT *, 'unchanged' AS change_type FROM (FROM refreshed INTERSECT FROM stored)
    UNION ALL
    SELECT *, if(to_json([{key}]) IN (SELECT to_json([{key}]) FROM stored), 'updated', 'inserted')
    FROM (FROM refreshed EXCEPT FROM stored)
    """


REFRESH_DIM_DIRECTORS = _with_change_type(star.DIM_DIRECTORS, "director_id")

REFRESH_DIM_ROLES = _with_change_type(star.DIM_ROLES, "role_id, role_name")

REFRESH_FACT_RATINGS = f"""
WITH stored AS MATERIALIZED ({star.FACT_WITH_SOURCE}),
matched AS (
    SELECT {star.FACT_ORDER}, max(rating_id) AS old_id
    FROM (FROM stored UNION ALL BY NAME FROM ({_with_deliveries_applied(star.UNNUMBERED_FACT)}))
    GROUP BY ALL HAVING bool_or(rating_id IS NULL)
)
SELECT
    coalesce(
        old_id, (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY old_id ORDER BY {star.FACT_ORDER})
    ) AS rating_id,
    * EXCLUDE (old_id, source_movie_id), source_movie_id, old_id IS NULL AS is_new
FROM matched
"""

STAR_REFRESH = " UNION ALL ".join(
    f"""(
    WITH earlier AS MATERIALIZED ({before_sql}),
    later AS MATERIALIZED (SELECT {", ".join(_STAR_COLUMNS[table].split())} FROM ({after_sql}))
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM earlier) AS rows_before,
        (SELECT count(*) FROM later) AS rows_after,
        (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added,
        (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed
    )"""
    for table, before_sql, after_sql in [
        ("dim_movies", star.DIM_MOVIES, REFRESH_DIM_MOVIES),
        ("dim_directors", star.DIM_DIRECTORS, REFRESH_DIM_DIRECTORS),
        ("dim_genres", star.DIM_GENRES, REFRESH_DIM_GENRES),
        ("dim_roles", star.DIM_ROLES, REFRESH_DIM_ROLES),
        ("dim_date", star.DIM_DATE, REFRESH_DIM_DATE),
        ("fact_ratings", star.FACT_RATINGS, REFRESH_FACT_RATINGS),
    ]
)

REFRESH_STUDIOS = """
SELECT production_company, bool_and(update_id IS NOT NULL) AS is_new
FROM (FROM movies_staging UNION ALL BY NAME FROM movie_updates) WHERE production_company IS NOT NULL GROUP BY 1
"""


def _table_row_counts_sql(tables) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in tables
    )


TABLES_AFTER_STAGING = _table_row_counts_sql(table.name for table in STAGING_TABLES)

TABLES_AFTER_DROPPING_STAGING = (
    f"WITH dim_date AS ({star.DIM_DATE}) {_table_row_counts_sql(['dim_date'])}"
)

TABLES_AFTER_CSV_BUILD = f"""
{UPLOADS_AS_STAGING}, quarantine AS ({LOAD_QUARANTINE}) FROM ({WITH_STAR} {_table_row_counts_sql([*_STAR_COLUMNS, "quarantine"])})
"""

RESTAGED_RATINGS = "SELECT DISTINCT * FROM ratings_staging"

FILMS_THROUGH_CATALOG = "FROM movies_staging"

STORED_FILM_RATINGS = """
SELECT movie_id, max(avg_rating) FILTER (avg_rating BETWEEN 1 AND 10) AS rating, max(total_votes) AS total_votes
FROM ratings_staging WHERE movie_id IS NOT NULL GROUP BY 1
"""
