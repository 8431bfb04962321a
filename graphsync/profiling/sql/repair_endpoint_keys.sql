-- DuckDB lower-cases letter by letter. The full Unicode rules have tests of their own.
WITH ends AS (
    SELECT unnest([label, dst_label]) AS label, unnest([name, dst_name]) AS name, unnest([src, dst]) AS key
    FROM exported WHERE kind = 'edge'
),
absent AS (SELECT label, name, count(*) AS n FROM ends ANTI JOIN exported_keys USING (key) GROUP BY ALL),
spellings AS (SELECT label, name, count(*) AS n FROM exported WHERE kind = 'node' GROUP BY ALL)
SELECT a.label AS node_label, a.name AS node_name, a.n AS n_mentions, count(*) AS n_candidates,
       first(s.label ORDER BY s.n DESC, s.label, s.name) AS match_label,
       first(s.name ORDER BY s.n DESC, s.label, s.name) AS match_name
FROM absent a JOIN spellings s
  ON lower(nfc_normalize(trim(a.label, E' \t\r\n'))) = lower(nfc_normalize(trim(s.label, E' \t\r\n')))
 AND lower(nfc_normalize(trim(a.name, E' \t\r\n'))) = lower(nfc_normalize(trim(s.name, E' \t\r\n')))
GROUP BY ALL
