"""DuckDB reference SQL for the model-independent columns of the predefined queries.

The statements read a dataset's tables through views of the same names and assume ``doc_id`` is unique.
"""

from __future__ import annotations

import string

from graphsync.llm.columns import PLAIN_WORD_PATTERN, WHITESPACE_WORD_PATTERN

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS = f"regexp_extract_all({_LOWERED}, '{PLAIN_WORD_PATTERN}')"

LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM texts
),
found AS (
    SELECT doc_id, start, CASE WHEN a || ' ' || b = 'cc by' THEN 'cc-by'
                               WHEN a || ' ' || b || ' ' || c = 'general public license' THEN 'gpl'
                               WHEN a || ' ' || b || ' ' || c = 'all rights reserved' THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id, n_words
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
places AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
runs AS (
    SELECT doc_id, start, size,
           string_agg(word, ' ') OVER (PARTITION BY doc_id, size ORDER BY start
                                       ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
    FROM places, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (size, run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

TEXT_MEASURES_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WHITESPACE_WORD_PATTERN}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WHITESPACE_WORD_PATTERN}')] AS lines
    FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM texts
),
twins AS (FROM places WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
