WITH versions AS (
    FROM valid WHERE ts <= 1710460800
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, list_order DESC) = 1
),
alive AS (FROM versions v WHERE NOT EXISTS (FROM deletions d WHERE d.key = v.key AND d.ts BETWEEN v.ts AND 1710460800))
SELECT kind, label, name, dst_label, dst_name, edge_label, properties, ts FROM alive
WHERE kind = 'node' OR (src IN (SELECT key FROM alive) AND dst IN (SELECT key FROM alive))
