"""Reference DuckDB SQL for the loads, run over the line archive. Tests compare the loader's output against it."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

# Each file's fields in order, with the type or maximum length of each.
_DECLARED_COLUMNS = """
SELECT file_name, unnest(names) AS column_name, unnest(rules) AS rule, generate_subscripts(names, 1) AS position
FROM (VALUES
    ('movie.csv',
     ['id', 'title', 'year', 'date_published', 'duration', 'country', 'worldwide_gross_income', 'languages',
      'production_company'],
     ['10', '200', 'integer', 'date', 'integer', '250', '30', '200', '200']),
    ('names.csv', ['id', 'name', 'height', 'date_of_birth', 'known_for_movies'],
     ['10', '100', 'integer', 'date', '100']),
    ('ratings.csv', ['movie_id', 'avg_rating', 'total_votes', 'median_rating'],
     ['10', 'decimal', 'integer', 'integer']),
    ('genre.csv', ['movie_id', 'genre'], ['10', '50']),
    ('director_mapping.csv', ['movie_id', 'name_id'], ['10', '10']),
    ('role_mapping.csv', ['movie_id', 'name_id', 'category'], ['10', '10', '10'])
) files (file_name, names, rules)
"""


def _validation_cte(
    is_header: str = "line_no = 1", has_tokens: str = "file_name = 'names.csv'"
) -> str:
    """Build a WITH clause defining `findings` (each field's `problem`) and `verdicts` (each line's `reason`)."""
    return f"""
    WITH declared AS ({_DECLARED_COLUMNS}),
    split AS (
        SELECT *, regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)*') AS well_quoted,
            [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), nullif(raw, ''))
             FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS texts,
            [if({has_tokens} AND piece IN ('', 'NULL'), NULL, piece) FOR piece IN texts] AS f
        FROM csv_lines JOIN (SELECT file_name, count(*) AS width FROM declared GROUP BY 1) USING (file_name)
        WHERE line_text <> '' AND NOT ({is_header})
    ),
    findings AS (
        SELECT line_id, file_name, column_name, f[position] AS field_text,
            CASE
                WHEN field_text IS NULL THEN if(column_name = 'name', 'missing', NULL)
                WHEN rule = 'integer' THEN if(
                    regexp_full_match(field_text, '[+-]?[0-9]+') AND try_cast(field_text AS BIGINT) IS NOT NULL,
                    NULL, 'bad_type')
                WHEN rule = 'decimal' THEN if(
                    regexp_full_match(field_text, '[+-]?[0-9]+([.][0-9]+)?')
                    AND abs(try_cast(field_text AS DECIMAL(18, 1))) < 100, NULL, 'bad_type')
                WHEN rule = 'date' THEN if(try_cast(field_text AS DATE)::VARCHAR = field_text
                    AND length(field_text) = 10, NULL, 'bad_type')
                WHEN length(field_text) > try_cast(rule AS INTEGER) THEN 'too_long'
            END AS problem
        FROM split JOIN declared USING (file_name) WHERE well_quoted AND len(f) = width
    ),
    verdicts AS MATERIALIZED (
        SELECT *,
            CASE
                WHEN NOT well_quoted THEN 'quoting'
                WHEN len(f) <> width THEN 'field_count'
                WHEN list_contains(problems, 'missing') THEN 'missing'
                ELSE list_min(problems)
            END AS reason
        FROM split LEFT JOIN (SELECT line_id, list(problem) AS problems FROM findings GROUP BY 1) USING (line_id)
    )
    """


def _accepted_rows_sql(
    file_name: str, columns: str, cte: str = _validation_cte()
) -> str:
    return f"{cte} SELECT {columns} FROM verdicts WHERE file_name = '{file_name}' AND reason IS NULL"


_FILM_COLUMNS = """
f[1] AS id, f[2] AS title, try_cast(f[3] AS BIGINT) AS year, try_cast(f[4] AS DATE) AS date_published,
try_cast(f[5] AS BIGINT) AS duration, f[6] AS country, f[7] AS worldwide_gross_income, f[8] AS languages,
f[9] AS production_company
"""

LOAD_MOVIES = _accepted_rows_sql("movie.csv", _FILM_COLUMNS)

LOAD_MOVIES_DEFAULT_FORMAT = _accepted_rows_sql(
    "movie.csv", _FILM_COLUMNS, _validation_cte(is_header="false", has_tokens="true")
)

LOAD_NAMES = _accepted_rows_sql(
    "names.csv",
    """f[1] AS id, f[2] AS name, try_cast(f[3] AS BIGINT) AS height, try_cast(f[4] AS DATE) AS date_of_birth,
    f[5] AS known_for_movies""",
)

_RATING_COLUMNS = """
f[1] AS movie_id, try_cast(f[2] AS DECIMAL(3, 1)) AS avg_rating, try_cast(f[3] AS BIGINT) AS total_votes,
try_cast(f[4] AS BIGINT) AS median_rating
"""

LOAD_RATINGS = _accepted_rows_sql("ratings.csv", _RATING_COLUMNS)

LOAD_GENRES = _accepted_rows_sql("genre.csv", "f[1] AS movie_id, f[2] AS genre")

LOAD_DIRECTOR_MAPPING = _accepted_rows_sql(
    "director_mapping.csv", "f[1] AS movie_id, f[2] AS name_id"
)

LOAD_ROLE_MAPPING = _accepted_rows_sql(
    "role_mapping.csv", "f[1] AS movie_id, f[2] AS name_id, f[3] AS category"
)

LOAD_QUARANTINE = f"{_validation_cte()} SELECT upload_id, file_name, line_text, reason FROM verdicts WHERE reason IS NOT NULL"

LOAD_STRICT_FILES = f"""
{_validation_cte()}
SELECT csv_lines.upload_id, csv_lines.file_name, if(count(reason) = 0, 'loaded', 'refused') AS status,
    count(verdicts.line_id) AS data_lines, count(reason) AS bad_lines, if(bad_lines = 0, data_lines, 0) AS rows_loaded
FROM csv_lines SEMI JOIN declared USING (file_name) LEFT JOIN verdicts USING (line_id) GROUP BY 1, 2
"""

RETRY_QUARANTINE = f"""
WITH first_try AS ({_validation_cte()} FROM verdicts), second_try AS ({_validation_cte(has_tokens="true")} FROM verdicts),
outcomes AS (
    SELECT a.file_name, a.reason IS NULL AS loaded, loaded OR b.reason IS NULL AS staged, if(loaded, a.f, b.f) AS fields
    FROM first_try a JOIN second_try b USING (line_id)
)
SELECT file_name, count(*) FILTER (loaded) AS rows_before, count(*) FILTER (staged AND NOT loaded) AS rows_recovered,
    count(*) FILTER (staged) AS rows_after, count(*) FILTER (NOT staged) AS still_rejected,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (staged), 0)::BIGINT AS null_fields
FROM (SELECT DISTINCT file_name FROM ({_DECLARED_COLUMNS})) LEFT JOIN outcomes USING (file_name) GROUP BY 1
"""

FAILING_CSV_FIELDS = f"""
{_validation_cte()} SELECT line_id, file_name, column_name, problem, field_text FROM findings WHERE problem IS NOT NULL
"""

# A WITH clause that shadows the staging tables, so that queries against them run on the loaded uploads instead.
UPLOADS_AS_STAGING = f"""
WITH movies_staging AS MATERIALIZED ({LOAD_MOVIES}), names_staging AS MATERIALIZED ({LOAD_NAMES}),
ratings_staging AS MATERIALIZED ({LOAD_RATINGS}), genres_staging AS MATERIALIZED ({LOAD_GENRES}),
director_mapping_staging AS MATERIALIZED ({LOAD_DIRECTOR_MAPPING}),
role_mapping_staging AS MATERIALIZED ({LOAD_ROLE_MAPPING})
"""


def _parsed_lines_sql(
    file_name: str, columns: str, cte: str = _validation_cte()
) -> str:
    return f"""
    {cte} SELECT line_text, reason, {columns}
    FROM (SELECT * REPLACE (if(reason IS NULL, f, NULL) AS f) FROM verdicts) WHERE file_name = '{file_name}'
    """


RATING_LINES = _parsed_lines_sql("ratings.csv", _RATING_COLUMNS)

PEOPLE_LINES_IN_DEFAULT_FORMAT = _parsed_lines_sql(
    "names.csv", "", _validation_cte(is_header="false")
)

FILM_LINES_WITH_NULL_TOKENS = _parsed_lines_sql(
    "movie.csv",
    "f[5]::BIGINT AS duration, f[7] AS worldwide_gross_income",
    _validation_cte(has_tokens="true"),
)

FILM_TITLES_AS_READ = _parsed_lines_sql("movie.csv", "f[2] AS title, f[8] AS languages")

BLANK_STUDIO_COUNTS = f"""
SELECT count(*) - count(production_company) AS null_count, count(*) FILTER (production_company = '') AS empty_count
FROM ({LOAD_MOVIES})
"""

UPLOAD_HEADERS = f"""
SELECT upload_id::VARCHAR AS upload, file_name, line_text
FROM csv_lines SEMI JOIN ({_DECLARED_COLUMNS}) USING (file_name) WHERE line_no = 1 AND line_text <> ''
"""
