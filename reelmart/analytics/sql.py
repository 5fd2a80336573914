"""The analyses in plain DuckDB SQL over the staging tables. The tests hold the jobs to these."""

from reelmart.star.sql import USD_AMOUNT

FACT_CTES = f"""
WITH film AS (
    SELECT id AS movie_id, max(title) AS title, max(year) AS year, max(date_published) AS date_published,
        year(max(date_published)) AS release_year, max(duration) AS duration, max(country) AS country,
        max(languages) AS languages, max(production_company) AS production_company, max({USD_AMOUNT}) AS revenue
    FROM movies_staging WHERE id IS NOT NULL GROUP BY id
),
person AS (
    SELECT id AS name_id, max(name) AS name, max(height) AS height, max(date_of_birth) AS date_of_birth
    FROM names_staging GROUP BY id
),
rated AS (SELECT movie_id, max(avg_rating) AS rating FROM ratings_staging WHERE avg_rating BETWEEN 1 AND 10 GROUP BY 1),
voted AS (SELECT movie_id, max(total_votes) AS total_votes FROM ratings_staging GROUP BY 1),
film_genre AS (SELECT DISTINCT * FROM genres_staging WHERE columns(*) IS NOT NULL),
directed AS (SELECT DISTINCT * FROM director_mapping_staging WHERE columns(*) IS NOT NULL),
performed AS (SELECT DISTINCT movie_id, name_id FROM role_mapping_staging WHERE columns('_id') IS NOT NULL)
"""

FILM_OVERVIEW = f"""
{FACT_CTES}
SELECT movie_id, title, date_published, rating,
    (SELECT string_agg(genre, '|' ORDER BY genre) FROM film_genre WHERE movie_id = film.movie_id) AS genres,
    (SELECT string_agg(name, '|' ORDER BY name) FROM directed JOIN person USING (name_id)
     WHERE movie_id = film.movie_id) AS directors,
    (SELECT count(*) FROM performed WHERE movie_id = film.movie_id) AS cast_size
FROM film LEFT JOIN rated USING (movie_id)
"""

RELEASE_CALENDAR_ROLLUP = f"""
{FACT_CTES}
SELECT release_year, month(date_published) AS release_month, day(date_published) AS release_day,
    count(*) AS film_count, count(rating) AS rated_count, avg(rating) AS mean_rating
FROM film LEFT JOIN rated USING (movie_id) WHERE date_published IS NOT NULL
GROUP BY ROLLUP (release_year, release_month, release_day) HAVING count(*) > 0
"""

COUNTRY_LANGUAGE_OUTPUT = f"""
{FACT_CTES},
pieces AS (
    SELECT movie_id, 'country' AS list_name, unnest(string_split(country, ',')) AS piece FROM film
    UNION ALL SELECT movie_id, 'languages', unnest(string_split(languages, ',')) FROM film
),
entries AS (SELECT DISTINCT movie_id, list_name, trim(piece, ' ') AS entry FROM pieces WHERE entry NOT IN ('', 'NULL'))
SELECT list_name, entry, count(*) AS film_count, count(*) FILTER (listed = 1) AS sole_count,
    sum(1 / listed) AS shared_credit
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, list_name) AS listed FROM entries) GROUP BY 1, 2
"""

STUDIO_REVENUE_RANKING = f"""
{FACT_CTES}
SELECT release_year,
    row_number() OVER (PARTITION BY release_year ORDER BY sum(revenue) DESC, production_company) AS place,
    production_company, count(*) AS film_count, sum(revenue)::DECIMAL(38, 0) AS total_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY release_year), 0) AS market_share
FROM film WHERE revenue IS NOT NULL AND release_year IS NOT NULL AND production_company NOT IN ('', 'NULL')
GROUP BY release_year, production_company QUALIFY place <= 10
"""

RUNTIME_TRENDS = f"""
{FACT_CTES}
SELECT release_year, count(*) AS film_count, avg(duration) AS mean_duration,
    quantile_cont(duration, 0.5) AS median_duration, quantile_cont(duration, 0.9) AS p90_duration,
    max(duration) AS max_duration, count(*) FILTER (duration > 200) AS long_films
FROM film WHERE release_year IS NOT NULL AND duration > 0 GROUP BY 1
"""

RATING_CUBE = f"""
{FACT_CTES},
cells AS (
    SELECT grouping(genre, release_year, country) AS rolled_up, genre, release_year, country, max(rating) AS rating
    FROM film JOIN rated USING (movie_id) LEFT JOIN film_genre USING (movie_id)
    GROUP BY movie_id, CUBE (genre, release_year, country)
)
SELECT rolled_up, genre, release_year, country, count(*) AS film_count, avg(rating) AS mean_rating
FROM cells GROUP BY ALL
"""

GENRE_YEAR_TRENDS = f"""
{FACT_CTES},
released AS (FROM film JOIN film_genre USING (movie_id) LEFT JOIN rated USING (movie_id) WHERE release_year IS NOT NULL)
SELECT *,
    film_count / (SELECT count(*) FROM film WHERE release_year = this.release_year) AS year_share,
    film_count - (SELECT count(*) FROM released WHERE genre = this.genre AND release_year = this.release_year - 1)
        AS count_change,
    (SELECT avg(rating) FROM released WHERE genre = this.genre AND this.release_year - release_year BETWEEN 0 AND 2)
        AS rolling_rating
FROM (SELECT genre, release_year, count(*) AS film_count FROM released GROUP BY ALL) this
"""

MOST_POPULAR_FILMS_PER_GENRE = f"""
{FACT_CTES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY total_votes DESC, movie_id) AS place,
    movie_id, title, total_votes, rating
FROM film JOIN film_genre USING (movie_id) JOIN voted USING (movie_id) LEFT JOIN rated USING (movie_id)
WHERE total_votes IS NOT NULL QUALIFY place <= 10
"""

GENRE_PAIRS = f"""
{FACT_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS films FROM film_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS film_count,
    count(*) * (SELECT count(DISTINCT movie_id) FROM film_genre) / max(a.films * b.films) AS lift,
    avg(rating) AS mean_rating
FROM sized a JOIN sized b USING (movie_id) LEFT JOIN rated USING (movie_id) WHERE a.genre < b.genre GROUP BY 1, 2
"""

RATING_REVENUE_CORRELATION = f"""
{FACT_CTES}
SELECT genre, count(*) AS film_count, avg(revenue) AS mean_revenue,
    if(count(DISTINCT rating) > 1 AND count(DISTINCT revenue) > 1, corr(rating, ln(revenue)), NULL) AS correlation
FROM film JOIN rated USING (movie_id) JOIN film_genre USING (movie_id) WHERE revenue > 0 GROUP BY 1
"""

DIRECTOR_SCORECARD = f"""
{FACT_CTES}
SELECT name_id AS director_id, name, count(*) AS film_count, count(rating) AS rated_count, avg(rating) AS mean_rating,
    max(rating) AS best_rating,
    first(movie_id ORDER BY rating DESC, movie_id) FILTER (rating IS NOT NULL) AS best_movie_id
FROM directed LEFT JOIN rated USING (movie_id) LEFT JOIN person USING (name_id) GROUP BY 1, 2
"""

SUCCESSFUL_DIRECTOR_TRAITS = f"""
{FACT_CTES},
careers AS (
    SELECT name_id, sum(rating * 10)::BIGINT // (10 * count(rating)) AS rating_band, count(*) AS films,
        min(release_year) AS debut
    FROM directed LEFT JOIN rated USING (movie_id) LEFT JOIN film USING (movie_id) GROUP BY 1 HAVING count(rating) > 0
)
SELECT rating_band, count(*) AS director_count, avg(films) AS mean_films, avg(height) AS mean_height,
    avg(debut - year(date_of_birth)) AS mean_debut_age
FROM careers LEFT JOIN person USING (name_id) GROUP BY 1
"""

DIRECTOR_CAREER_STEPS = f"""
{FACT_CTES}
SELECT name_id AS director_id, movie_id, row_number() OVER career AS film_no, date_published,
    date_published - lag(date_published) OVER career AS days_since_previous, rating,
    avg(rating) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean_rating
FROM directed JOIN film USING (movie_id) LEFT JOIN rated USING (movie_id) WHERE date_published IS NOT NULL
WINDOW career AS (PARTITION BY name_id ORDER BY date_published, movie_id)
"""

NAMESAKE_DIRECTORS = """
SELECT name, id AS director_id, count(*) OVER (PARTITION BY name) AS namesake_count,
    count(DISTINCT movie_id) AS film_count
FROM names_staging JOIN director_mapping_staging ON id = name_id GROUP BY name, id QUALIFY namesake_count > 1
"""

TOP_PERFORMERS_PER_ROLE = f"""
{FACT_CTES}
SELECT category AS role_name, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, name_id) AS place,
    name_id AS role_id, name AS actor_name, count(*) AS film_count, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM role_mapping_staging) JOIN rated USING (movie_id) JOIN person USING (name_id)
WHERE category IS NOT NULL GROUP BY category, name_id, name QUALIFY place <= 10
"""

KNOWN_FOR_RESOLUTION = f"""
{FACT_CTES},
claims AS (
    SELECT DISTINCT id AS name_id, trim(unnest(string_split(known_for_movies, ',')), ' ') AS movie_id
    FROM names_staging WHERE id IS NOT NULL
)
SELECT name_id, movie_id, title, film.movie_id IS NOT NULL AS film_known,
    directed.name_id IS NOT NULL AS directed, performed.name_id IS NOT NULL AS performed
FROM claims LEFT JOIN film USING (movie_id)
LEFT JOIN directed USING (movie_id, name_id) LEFT JOIN performed USING (movie_id, name_id)
WHERE movie_id <> ''
"""

EXACT_CAST_REACH = f"""
{FACT_CTES}
SELECT genre, release_year, count(DISTINCT name_id) AS performer_count
FROM film JOIN film_genre USING (movie_id) JOIN performed USING (movie_id) WHERE release_year IS NOT NULL
GROUP BY genre, ROLLUP (release_year)
"""

SORTED_REVENUES_PER_GENRE = f"""
{FACT_CTES}
SELECT genre, list(revenue ORDER BY revenue) AS revenues
FROM film JOIN film_genre USING (movie_id) WHERE revenue IS NOT NULL GROUP BY 1
"""

EXACT_CREDIT_COUNTS = """
SELECT name_id, count(*) AS credit_count FROM role_mapping_staging WHERE name_id IS NOT NULL GROUP BY 1
"""
