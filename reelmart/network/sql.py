"""The network analyses in plain DuckDB SQL, by brute force. The tests hold the jobs to these."""

from reelmart.analytics.sql import FACT_CTES

_CREDITS_CTE = (
    f"credits AS MATERIALIZED ({FACT_CTES} FROM directed UNION FROM performed)"
)

_LINKS_CTE = """
links AS MATERIALIZED (
    SELECT DISTINCT a.name_id AS here, b.name_id AS there FROM credits a JOIN credits b USING (movie_id)
)
"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {_CREDITS_CTE}, {_LINKS_CTE},
labels (name_id, component_id) USING KEY (name_id) AS (
    SELECT DISTINCT name_id, name_id FROM credits
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labels changed JOIN links ON changed.name_id = here JOIN recurring.labels held ON held.name_id = there
    WHERE changed.component_id < held.component_id GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

COLLABORATION_DISTANCE = f"""
WITH RECURSIVE {_CREDITS_CTE}, {_LINKS_CTE},
reached (name_id, distance) USING KEY (name_id) AS (
    ({FACT_CTES} SELECT name_id, 0::BIGINT FROM directed GROUP BY 1 ORDER BY count(*) DESC, name_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT there, frontier.distance + 1
    FROM reached frontier JOIN links ON frontier.name_id = here ANTI JOIN recurring.reached seen ON seen.name_id = there
)
SELECT name_id, distance FROM (SELECT DISTINCT name_id FROM credits) LEFT JOIN reached USING (name_id)
"""

PEOPLE_INFLUENCE = f"""
WITH RECURSIVE {_CREDITS_CTE},
edges AS MATERIALIZED (
    SELECT 'f' || movie_id AS node, 'p' || name_id AS neighbour FROM credits
    UNION ALL SELECT 'p' || name_id, 'f' || movie_id FROM credits
),
scores (iteration, node, degree, nodes, score) AS (
    SELECT 0, node, count(*), count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY node
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), nodes, 0.15::DOUBLE / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node) WHERE iteration < 20 GROUP BY iteration, neighbour, nodes
)
SELECT node[2:] AS name_id, degree AS film_count, score FROM scores WHERE iteration = 20 AND starts_with(node, 'p')
"""

FREQUENT_COSTARS = f"""
{FACT_CTES}
SELECT a.name_id, row_number() OVER (PARTITION BY a.name_id ORDER BY count(*) DESC, b.name_id) AS place,
    b.name_id AS costar_id, count(*) AS shared_films
FROM performed a JOIN performed b USING (movie_id) WHERE a.name_id <> b.name_id
GROUP BY a.name_id, b.name_id QUALIFY place <= 3
"""

DIRECTOR_PERFORMER_PARTNERSHIPS = f"""
{FACT_CTES},
careers AS (SELECT movie_id, name_id AS director_id, count(*) OVER (PARTITION BY name_id) AS films FROM directed)
SELECT director_id, name_id AS performer_id, count(*) AS film_count, count(*) / max(films) AS director_share,
    avg(rating) AS mean_rating
FROM careers JOIN performed USING (movie_id) LEFT JOIN rated USING (movie_id)
WHERE director_id <> name_id GROUP BY 1, 2 HAVING film_count >= 3
"""

SIMILAR_FILMS_BY_CREDITS = f"""
WITH {_CREDITS_CTE},
teams AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS people FROM credits)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_people,
    count(*) / (max(a.people + b.people) - count(*)) AS similarity
FROM teams a JOIN teams b USING (name_id) WHERE a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING shared_people >= 3 AND similarity >= 0.5
"""
