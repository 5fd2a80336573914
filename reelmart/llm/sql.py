"""Reference implementations in DuckDB SQL for the corpus queries that can be fully expressed in SQL."""

from reelmart.llm.quality_rules import STOP_WORDS

QUALITY_RULES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS passage
    FROM placed QUALIFY place >= 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) steps (back) GROUP BY 1
),
stop_words AS (
    SELECT doc_id, count(*) AS n_stop_words FROM placed
    WHERE word IN (SELECT unnest([stop, upper(stop), upper(stop[1]) || stop[2:]]) FROM unnest({STOP_WORDS}) _ (stop))
    GROUP BY 1
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        (len(lines) - len(list_distinct(lines))) AS n_dup_lines, len(regexp_extract_all(whole, '\p{{Lu}}')) AS capitals,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_stop_words, 0) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN stop_words USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(n_words = 0 OR 50 * n_stop_words < n_words, 'stop_words', NULL),
        if(5 * capitals > 2 * word_chars, 'capitals', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_lines = 0 OR n_words < 2 * n_lines, 'short_lines', NULL)
    ) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * value::DOUBLE) FOR value IN embedding] AS vector
    FROM embeddings WHERE len([1 FOR value IN embedding IF isfinite(value)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
