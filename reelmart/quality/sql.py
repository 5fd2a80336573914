"""The checks in plain DuckDB SQL over the staging tables. The tests hold the jobs to these."""

from reelmart.sources.catalogue import DELIVERY_TABLES
from reelmart.sources.schemas import STAGING_TABLES
from reelmart.sources.sql import FAILING_CSV_FIELDS
from reelmart.star.sql import USD_AMOUNT

_FOREIGN_KEYS = [
    ("ratings_staging", "movie_id", "movies_staging", "film_key"),
    ("genres_staging", "movie_id", "movies_staging", "film_key"),
    ("director_mapping_staging", "movie_id", "movies_staging", "film_key"),
    ("role_mapping_staging", "movie_id", "movies_staging", "film_key"),
    ("director_mapping_staging", "name_id", "names_staging", "person_key"),
    ("role_mapping_staging", "name_id", "names_staging", "person_key"),
]

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3,
        count(*) AS row_count, count(DISTINCT whole) AS version_count, list_count(parts) < len(parts) AS has_null
    FROM (SELECT [{", ".join(table.key)}] AS parts, staged AS whole FROM {table.name} staged)
    GROUP BY parts HAVING row_count > 1 OR has_null
    """ for table in STAGING_TABLES)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS missing_key, count(*) AS row_count
    FROM {child} ANTI JOIN {parent} ON {column} = id WHERE {column} IS NOT NULL GROUP BY {column}
    """ for child, column, parent, _ in _FOREIGN_KEYS)

CHECK_RATING_RANGE = """
SELECT *, if(avg_rating < 1, 'too_low', 'too_high') AS problem FROM ratings_staging
WHERE avg_rating < 1 OR avg_rating > 10
"""

CHECK_RELEASE_YEARS = """
SELECT DISTINCT id AS movie_id, year AS stated_year, date_published, year(date_published) AS release_year
FROM movies_staging WHERE year <> year(date_published)
"""

_FAILING_ROWS = [
    *[
        (
            table.name,
            "primary_key",
            f"QUALIFY count(*) OVER (PARTITION BY {key}) > 1 OR list_count({key}) < len({key})",
        )
        for table in STAGING_TABLES
        for key in [f"[{', '.join(table.key)}]"]
    ],
    *[
        (child, rule, f"ANTI JOIN {parent} ON {column} = id WHERE {column} IS NOT NULL")
        for child, column, parent, rule in _FOREIGN_KEYS
    ],
    ("ratings_staging", "rating_range", "WHERE avg_rating < 1 OR avg_rating > 10"),
]

STAGING_QUALITY_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM (FROM {table} {failing})) AS failed_rows
    """ for table, rule, failing in _FAILING_ROWS)

USD_GROSS_AMOUNTS = f"""
SELECT movie_id, worldwide_gross_income,
    CASE
        WHEN coalesce(worldwide_gross_income, '') = '' OR contains(worldwide_gross_income, 'NULL') THEN 'missing'
        WHEN NOT starts_with(worldwide_gross_income, '$') THEN 'not_dollar'
        ELSE if(revenue IS NULL, 'unreadable', 'ok')
    END AS status,
    revenue
FROM (SELECT DISTINCT id AS movie_id, worldwide_gross_income, {USD_AMOUNT} AS revenue FROM movies_staging)
"""

STAGING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
        if({field.is_text}, count(*) FILTER (cell::VARCHAR IN ('', 'NULL')), NULL) AS token_count,
        if({field.is_text}, max(length(cell::VARCHAR)), NULL) AS max_length
    FROM (SELECT {field.name} AS cell FROM {table.name})
    """ for table in STAGING_TABLES for field in table.fields)

CHECK_CSV_FIELDS = FAILING_CSV_FIELDS

CSV_FIELD_PROBLEM_COUNTS = f"""
SELECT file_name, column_name, problem, count(*) AS field_count FROM ({FAILING_CSV_FIELDS}) GROUP BY ALL
"""

REPEATED_FILM_IDS = f"""
SELECT key_1 AS id, row_count, version_count, has_null FROM ({CHECK_PRIMARY_KEYS}) WHERE table_name = 'movies_staging'
"""

INCOMPLETE_CAST_CREDITS = (
    "FROM role_mapping_staging WHERE movie_id || name_id || category IS NULL"
)

UNKNOWN_RATED_FILMS = f"SELECT missing_key, row_count FROM ({CHECK_FOREIGN_KEYS}) WHERE table_name = 'ratings_staging'"

MEDIAN_RATINGS_OFF_SCALE = """
SELECT *, if(median_rating < 1, 'too_low', 'too_high') AS problem FROM ratings_staging
WHERE median_rating < 1 OR median_rating > 10
"""

ORPHAN_KEY_REPAIRS = f"""
SELECT table_name, column_name, missing_key, row_count, min(id) AS suggested_key
FROM ({CHECK_FOREIGN_KEYS})
JOIN (SELECT 'movie_id' AS column_name, id FROM movies_staging UNION SELECT 'name_id', id FROM names_staging)
    USING (column_name)
WHERE lower(trim(missing_key, ' ')) = lower(trim(id, ' ')) GROUP BY ALL HAVING count(*) = 1
"""

LABEL_SPELLING_REPAIRS = """
SELECT column_name, spelling, count(*) AS row_count,
    first(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
        AS suggested_spelling
FROM (
    SELECT 'genre' AS column_name, genre AS spelling FROM genres_staging
    UNION ALL SELECT 'category', category FROM role_mapping_staging
)
GROUP BY column_name, spelling QUALIFY spelling <> suggested_spelling
"""

DELIVERY_DELAYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, delivered_on - changed_at::DATE AS delay_days,
        count(DISTINCT update_id) AS change_count, count(*) - change_count AS redelivered_count
    FROM {table} GROUP BY delay_days
    """ for table in DELIVERY_TABLES)
