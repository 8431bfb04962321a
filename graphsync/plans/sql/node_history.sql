WITH states AS (
    FROM valid WHERE kind = 'node' QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY list_order DESC) = 1
),
starts AS (FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY key ORDER BY ts))
SELECT label AS node_label, name AS node_name, (row_number() OVER in_order)::INTEGER AS version, content,
       ts AS valid_from, lead(ts) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY key ORDER BY ts)
