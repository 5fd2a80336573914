"""DuckDB SQL queries for the holdout ground truth and baselines used to evaluate the models."""

from reelmart.analytics.sql import FACT_CTES

FILM_RATINGS = f"{FACT_CTES} SELECT movie_id, year, rating FROM film LEFT JOIN rated USING (movie_id)"

FILM_REVENUES = f"{FACT_CTES} SELECT movie_id, year, if(revenue > 0, revenue, NULL) AS revenue FROM film"

FILM_GENRE_LISTS = f"""
{FACT_CTES}
SELECT movie_id, year, list(genre) FILTER (genre IS NOT NULL) AS genres
FROM film LEFT JOIN film_genre USING (movie_id) GROUP BY ALL
"""

DIRECTOR_MEASURES = f"""
{FACT_CTES}
SELECT name_id AS director_id, count(*) AS rated_count, avg(rating) AS mean_rating,
    avg(ln(1 + greatest(total_votes, 0)::DOUBLE)) AS mean_log_votes
FROM directed JOIN rated USING (movie_id) JOIN voted USING (movie_id) GROUP BY 1
"""

DIRECTOR_PERFORMER_PAIRS = f"""
{FACT_CTES}
SELECT directed.name_id AS director_id, performed.name_id AS performer_id, min(year) < 2020 AS is_past
FROM directed JOIN performed USING (movie_id) JOIN film USING (movie_id)
WHERE year IS NOT NULL AND directed.name_id <> performed.name_id GROUP BY 1, 2
"""
