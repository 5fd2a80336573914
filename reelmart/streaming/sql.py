"""DuckDB reference queries over the full history, used by the tests to verify each stream's final output."""

from reelmart.plans.sql import REFRESH_DIM_MOVIES, REFRESH_PEOPLE, STAR_FROM_STAGING
from reelmart.sources.schemas import STAGING_TABLES
from reelmart.sources.sql import LOAD_STRICT_FILES, UPLOADS_AS_STAGING

_STAGED_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.file_name}' AS file_name, count(*) AS rows_loaded, count(DISTINCT staged) AS distinct_rows
    FROM {table.name} staged
    """ for table in STAGING_TABLES)

STREAM_CSV_UPLOADS = f"""
{UPLOADS_AS_STAGING}
SELECT file_name, count(*) AS file_count, rows_loaded, distinct_rows, sum(bad_lines)::BIGINT AS rows_rejected
FROM ({LOAD_STRICT_FILES}) files (upload_id, file_name, status, data_lines, bad_lines, whole_file_rows)
JOIN ({_STAGED_COUNTS}) USING (file_name) GROUP BY ALL
"""

STREAM_TOP_COUNTRIES = f"""
SELECT country, count(*) AS movie_count, count(*) FILTER (is_new) AS added_count,
    row_number() OVER (ORDER BY count(*) DESC, country) AS place
FROM ({REFRESH_DIM_MOVIES}) GROUP BY country
"""

STREAM_DIM_DIRECTORS = f"""
SELECT id AS director_id, name, date_of_birth, height, update_id
FROM ({REFRESH_PEOPLE}) WHERE id IN (SELECT name_id FROM director_mapping_staging)
"""

STREAM_CURRENT_RATINGS = """
SELECT movie_id, changed_at, avg_rating, total_votes, total_votes - first_value(total_votes) OVER history AS vote_gain,
    row_number() OVER history AS update_count
FROM (SELECT DISTINCT * FROM rating_updates WHERE movie_id IS NOT NULL)
WINDOW history AS (PARTITION BY movie_id ORDER BY changed_at, update_id)
QUALIFY lead(update_id) OVER history IS NULL
"""

STREAM_GENRE_DAILY_ACTIVITY = """
SELECT changed_at::DATE AS change_date, genre, count(*) AS update_count,
    count(*) FILTER (delivered_on - changed_at::DATE > 1) AS late_count,
    avg(avg_rating) FILTER (avg_rating BETWEEN 1 AND 10) AS mean_rating
FROM (SELECT DISTINCT * FROM rating_updates)
LEFT JOIN (SELECT DISTINCT * FROM genres_staging WHERE genre IS NOT NULL) USING (movie_id)
GROUP BY 1, 2
"""

STREAM_EARLY_RATINGS = """
SELECT DISTINCT film.update_id AS movie_update_id, rating.update_id AS rating_update_id, movie_id, avg_rating,
    (epoch_us(rating.changed_at) - epoch_us(film.changed_at)) // 1000000 AS delay_seconds
FROM movie_updates film JOIN rating_updates rating ON id = movie_id
WHERE rating.changed_at >= film.changed_at AND rating.changed_at < film.changed_at + INTERVAL 168 HOURS
"""

REBUILD_FROM_UPLOADS = f"""
WITH early_lines AS MATERIALIZED (
    FROM csv_lines WHERE upload_id IN (
        FROM (SELECT DISTINCT upload_id FROM csv_lines) QUALIFY ntile(2) OVER (ORDER BY upload_id) = 1
    )
)
SELECT 1::BIGINT AS build_no, *
FROM (WITH csv_lines AS (FROM early_lines) FROM ({UPLOADS_AS_STAGING} FROM ({STAR_FROM_STAGING})))
UNION ALL SELECT 2, * FROM ({UPLOADS_AS_STAGING} FROM ({STAR_FROM_STAGING}))
"""
