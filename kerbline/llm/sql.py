"""DuckDB reference SQL used by the tests to verify the text query results."""

QUALITY_RULES = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward
           || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS five
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE five IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) s(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]', '', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS copy, unnest(string_split(text, chr(10))) AS line FROM docs)
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines FROM lines WHERE n_words > 0 GROUP BY doc_id
), removed AS (
    SELECT doc_id, count(*) AS n_removed_lines, sum(n_words)::BIGINT AS n_removed_words
    FROM (
        FROM lines WHERE normalised != ''
        QUALIFY count(DISTINCT copy) OVER (PARTITION BY source, normalised) > 10
    )
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(n_removed_words, 0) AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicates USING (doc_id) LEFT JOIN removed USING (doc_id)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND (n_words - n_removed_words < 10 OR 2 * n_removed_words > n_words) AS depleted
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM judged
"""

# Covers only the rule-based part of URL classification, not the model predictions.
URL_RULE_MATCHES = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
