WITH RECURSIVE walk(key, hops) AS (
    SELECT key, 0 FROM nodes SEMI JOIN wanted USING (key)
    UNION
    SELECT dst, hops + 1 FROM walk JOIN attached ON src = walk.key WHERE hops < 2
),
kept AS (SELECT key, min(hops) AS hops FROM walk GROUP BY key)
SELECT kind, label, name, dst_label, dst_name, edge_label, record_id, properties, hops
FROM stored LEFT JOIN kept USING (key)
WHERE hops IS NOT NULL OR (src IN (SELECT key FROM kept) AND dst IN (SELECT key FROM kept))
