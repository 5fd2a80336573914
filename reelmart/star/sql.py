"""Reference DuckDB SQL that builds the star schema and reports from staging. Tests validate the jobs against it."""

DIM_MOVIES = (
    "FROM (SELECT DISTINCT * FROM movies_staging) SELECT id AS movie_id, * EXCLUDE (id)"
)

DIM_DIRECTORS = """
SELECT DISTINCT id AS director_id, name, date_of_birth, height
FROM names_staging WHERE id IN (SELECT name_id FROM director_mapping_staging)
"""

DIM_GENRES = """
SELECT dense_rank() OVER (ORDER BY genre NULLS LAST) AS genre_id, genre FROM genres_staging GROUP BY genre
"""

DIM_GENRES_LITERAL = "SELECT row_number() OVER (ORDER BY genre NULLS LAST) AS genre_id, genre FROM genres_staging"

DIM_ROLES = """
SELECT id AS role_id, category AS role_name, name AS actor_name, date_of_birth, height
FROM role_mapping_staging JOIN names_staging ON name_id = id GROUP BY ALL
"""

DIM_DATE = """
SELECT date_id, day(date_id) AS day, month(date_id) AS month, year(date_id) AS year
FROM (SELECT DISTINCT date_published AS date_id FROM movies_staging) WHERE date_id IS NOT NULL
"""

# Requires a relation named genre_keys to supply the genre keys.
UNNUMBERED_FACT = """
SELECT DISTINCT
    movie_id AS source_movie_id, avg_rating AS rating, dim_genres_genre_id, dim_movies_movie_id,
    dim_date_date_id, dim_directors_director_id, dim_roles_role_id
FROM ratings_staging
LEFT JOIN (
    SELECT movie_id, genre_id AS dim_genres_genre_id FROM genres_staging LEFT JOIN genre_keys USING (genre)
) USING (movie_id)
LEFT JOIN (
    SELECT id AS movie_id, id AS dim_movies_movie_id, date_published AS dim_date_date_id FROM movies_staging
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, if(name_id IN (SELECT id FROM names_staging), name_id, NULL) AS dim_directors_director_id
    FROM director_mapping_staging
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, if(name_id IN (SELECT id FROM names_staging), name_id, NULL) AS dim_roles_role_id
    FROM role_mapping_staging
) USING (movie_id)
"""

FACT_ORDER = """
source_movie_id, rating, dim_genres_genre_id, dim_movies_movie_id, dim_date_date_id,
dim_directors_director_id, dim_roles_role_id
"""

FACT_WITH_SOURCE = f"""
WITH genre_keys AS ({DIM_GENRES})
SELECT row_number() OVER (ORDER BY {FACT_ORDER}) AS rating_id, * FROM ({UNNUMBERED_FACT})
"""

FACT_RATINGS = f"SELECT * EXCLUDE (source_movie_id) FROM ({FACT_WITH_SOURCE})"

# CTEs that join each film's links to their dimension rows without deduplication.
_LITERAL_LINKS = f"""
genre_rows AS (SELECT movie_id, genre_id FROM genres_staging LEFT JOIN ({DIM_GENRES_LITERAL}) USING (genre)),
film_rows AS (SELECT id AS movie_id, id, date_published FROM movies_staging),
director_rows AS (
    SELECT movie_id, director_id FROM director_mapping_staging LEFT JOIN ({DIM_DIRECTORS}) ON name_id = director_id
),
cast_rows AS (SELECT movie_id, role_id FROM role_mapping_staging LEFT JOIN ({DIM_ROLES}) ON name_id = role_id)
"""

UNNUMBERED_LITERAL_FACT = f"""
WITH {_LITERAL_LINKS}
SELECT movie_id AS source_movie_id, avg_rating, genre_id, id, date_published, director_id, role_id
FROM ratings_staging
LEFT JOIN genre_rows USING (movie_id) LEFT JOIN film_rows USING (movie_id)
LEFT JOIN director_rows USING (movie_id) LEFT JOIN cast_rows USING (movie_id)
"""

FACT_RATINGS_LITERAL = f"""
WITH {_LITERAL_LINKS},
genre_ranges AS (
    SELECT genre, min(genre_id) AS first_genre_id, max(genre_id) AS last_genre_id FROM ({DIM_GENRES_LITERAL}) GROUP BY 1
),
runs AS (
    SELECT movie_id AS source_movie_id, avg_rating AS rating, first_genre_id, last_genre_id, id AS dim_movies_movie_id,
        date_published AS dim_date_date_id, director_id AS dim_directors_director_id, role_id AS dim_roles_role_id,
        count(*) AS copies, copies * coalesce(last_genre_id - first_genre_id + 1, 1) AS fact_rows
    FROM ratings_staging
    LEFT JOIN (FROM genres_staging LEFT JOIN genre_ranges USING (genre)) USING (movie_id)
    LEFT JOIN film_rows USING (movie_id) LEFT JOIN director_rows USING (movie_id) LEFT JOIN cast_rows USING (movie_id)
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
SELECT * EXCLUDE (fact_rows), (sum(fact_rows) OVER so_far - fact_rows + 1)::BIGINT AS first_rating_id,
    (sum(fact_rows) OVER so_far)::BIGINT AS last_rating_id
FROM runs WINDOW so_far AS (ORDER BY {FACT_ORDER.replace("dim_genres_genre_id", "first_genre_id")})
"""

FACT_FANOUT_FORECAST = f"""
WITH {_LITERAL_LINKS},
factors AS (
    SELECT
        movie_id, rating_rows,
        greatest(1, (SELECT count(*) FROM film_rows WHERE movie_id = rated.movie_id)) AS film_factor,
        greatest(1, (SELECT count(*) FROM genre_rows WHERE movie_id = rated.movie_id)) AS genre_factor,
        greatest(1, (SELECT count(*) FROM director_rows WHERE movie_id = rated.movie_id)) AS director_factor,
        greatest(1, (SELECT count(*) FROM cast_rows WHERE movie_id = rated.movie_id)) AS cast_factor
    FROM (SELECT movie_id, count(*) AS rating_rows FROM ratings_staging GROUP BY movie_id) rated
)
SELECT *, rating_rows * film_factor * genre_factor * director_factor * cast_factor AS literal_rows FROM factors
"""

# Column expression that parses the USD revenue from a film row.
USD_AMOUNT = """
CASE WHEN starts_with(worldwide_gross_income, '$') THEN try_cast(
    regexp_extract(regexp_replace(worldwide_gross_income, '[$]? ', '', 'g'), '^[+-]?[0-9]+$') AS BIGINT
) END
"""

TOP_COUNTRIES = f"SELECT country, count(*) AS movie_count FROM ({DIM_MOVIES}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"

LONGEST_MOVIES = f"SELECT title, duration FROM ({DIM_MOVIES}) WHERE duration IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 5"

TOP_USD_REVENUE = f"""
SELECT title, {USD_AMOUNT} AS revenue FROM ({DIM_MOVIES}) WHERE revenue IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 10
"""

TALLEST_DIRECTORS = f"""
SELECT name, height FROM ({DIM_DIRECTORS}) WHERE height IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

MOST_PROLIFIC_DIRECTORS = f"""
SELECT name, count(DISTINCT dim_movies_movie_id) AS movie_count
FROM ({FACT_RATINGS}) JOIN ({DIM_DIRECTORS}) ON dim_directors_director_id = director_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

IGNORED_FILM_CHANGES = """
WITH cells AS (
    FROM (
        SELECT update_id, id, columns(* EXCLUDE (update_id, id, changed_at, delivered_on))::VARCHAR
        FROM (FROM movie_updates UNION BY NAME FROM movies_staging)
        WHERE id IN (SELECT id FROM movies_staging)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(* EXCLUDE (update_id, id))))
)
SELECT update_id, id AS movie_id, column_name, cell AS incoming_value
FROM cells
QUALIFY bool_and(update_id IS NOT NULL) OVER (PARTITION BY id, column_name, cell)
"""
