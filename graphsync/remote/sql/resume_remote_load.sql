WITH progress AS (
    SELECT key, ts, bool_or(acknowledged) AS done, count(DISTINCT request_id) AS n
    FROM sent WHERE task LIKE 'Insert%' OR task LIKE 'Update%' GROUP BY ALL
)
SELECT kind, label, name, dst_label, dst_name, edge_label, properties, ts, coalesce(n, 0) AS times_sent
FROM latest LEFT JOIN progress USING (key, ts) WHERE loadable AND done IS NOT TRUE
