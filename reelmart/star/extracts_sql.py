"""Reference DuckDB SQL for the extracts over the staging tables. Tests validate the extracts against these queries."""

from reelmart.star.sql import (
    DIM_DATE,
    DIM_DIRECTORS,
    DIM_GENRES,
    DIM_MOVIES,
    DIM_ROLES,
    FACT_WITH_SOURCE,
    USD_AMOUNT,
)

_TAKINGS = "SELECT id, worldwide_gross_income AS takings FROM movies_staging"

DOLLAR_PREFIXED_TAKINGS = f"{_TAKINGS} WHERE starts_with(takings, '$')"
STATED_TAKINGS = f"{_TAKINGS} WHERE NOT contains(takings, 'NULL')"
STATED_DOLLAR_TAKINGS = f"{STATED_TAKINGS} AND starts_with(takings, '$')"
BARE_TAKINGS = (
    f"SELECT *, regexp_replace(takings, '[$]? ', '', 'g') AS bare FROM ({_TAKINGS})"
)
TAKINGS_AS_NUMBERS = f"""
SELECT *, try_cast(regexp_extract(bare, '^[+-]?[0-9]+$') AS BIGINT) AS number FROM ({BARE_TAKINGS})
"""
TAKINGS_IN_DOLLARS = f"SELECT id, worldwide_gross_income AS takings, {USD_AMOUNT} AS revenue FROM movies_staging"
HIGHEST_DOLLAR_TAKINGS = f"""
SELECT id, revenue FROM ({TAKINGS_IN_DOLLARS}) WHERE revenue IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 10
"""

TIMED_FILMS = (
    "SELECT id, title, duration FROM movies_staging WHERE duration IS NOT NULL"
)
FILMS_PER_COUNTRY = (
    f"SELECT country, count(*) AS movie_count FROM ({DIM_MOVIES}) GROUP BY 1"
)
STUDIO_LOOKUP = """
SELECT row_number() OVER (ORDER BY production_company) AS studio_id, production_company
FROM movies_staging WHERE production_company IS NOT NULL GROUP BY production_company
"""

RELEASES_PER_DAY_OF_MONTH = """
SELECT day(date_published) AS day, count(*) AS release_count FROM movies_staging GROUP BY 1
"""
RELEASES_PER_MONTH = "SELECT month(date_published) AS month, count(*) AS release_count FROM movies_staging GROUP BY 1"
RELEASES_PER_YEAR = "SELECT year(date_published) AS year, count(*) AS release_count FROM movies_staging GROUP BY 1"
FILM_CHANGE_DATES = (
    "SELECT update_id, id, changed_at::DATE AS date_id FROM movie_updates"
)

COMMONEST_GENRES = "SELECT genre, count(*) AS link_count FROM genres_staging GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
KEYED_GENRE_LINKS = f"SELECT movie_id, genre, genre_id FROM genres_staging LEFT JOIN ({DIM_GENRES}) USING (genre)"

PEOPLE_DIRECTORY = (
    "SELECT id AS name_id, name, year(date_of_birth) AS birth_year FROM names_staging"
)
PEOPLE_WHO_DIRECT = (
    "FROM names_staging SEMI JOIN director_mapping_staging ON id = name_id"
)
FILMS_PER_DIRECTOR = "SELECT name_id, count(DISTINCT movie_id) AS movie_count FROM director_mapping_staging GROUP BY 1"
TALLEST_PERFORMERS = f"""
SELECT actor_name, height FROM ({DIM_ROLES}) WHERE height IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

DISTINCT_CAST_CREDITS = "SELECT DISTINCT * FROM role_mapping_staging"
NUMBERED_CAST_CREDITS = """
SELECT row_number() OVER (ORDER BY movie_id, name_id, category) AS credit_id, * FROM role_mapping_staging
"""
NAMED_CAST_CREDITS = """
SELECT movie_id, name_id, category, name
FROM role_mapping_staging JOIN (SELECT DISTINCT id, name FROM names_staging) ON name_id = id
"""

MOST_VOTED_RATINGS = """
SELECT movie_id, total_votes FROM ratings_staging WHERE total_votes IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 5
"""
RATINGS_WITH_FILM_KEYS = """
SELECT *, if(movie_id IN (SELECT id FROM movies_staging), movie_id, NULL) AS film_key FROM ratings_staging
"""
RATINGS_PER_GENRE = """
SELECT DISTINCT movie_id, avg_rating, genre FROM ratings_staging LEFT JOIN genres_staging USING (movie_id)
"""
RATINGS_ON_CALENDAR = f"""
SELECT DISTINCT movie_id, avg_rating, calendar.*
FROM ratings_staging LEFT JOIN movies_staging ON movie_id = id
LEFT JOIN ({DIM_DATE}) calendar ON date_published = date_id
"""

TRACED_FACT_ROWS = f"SELECT * EXCLUDE (rating_id) FROM ({FACT_WITH_SOURCE})"
FACT_ROWS_BY_DIRECTOR_NAME = f"""
SELECT * EXCLUDE (director_id) FROM ({TRACED_FACT_ROWS})
JOIN (SELECT DISTINCT director_id, name FROM ({DIM_DIRECTORS})) ON dim_directors_director_id = director_id
"""
