WITH unexported AS (
    SELECT key FROM stored SEMI JOIN exported USING (kind, own_label) WHERE key NOT IN (FROM exported_keys)
)
SELECT kind, label, name, dst_label, dst_name, edge_label, record_id,
       if(key IN (FROM unexported), 'NOT_EXPORTED', 'CASCADE') AS reason
FROM stored WHERE key IN (FROM unexported) OR src IN (FROM unexported) OR dst IN (FROM unexported)
