SELECT label AS node_label, name AS node_name, if(key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status,
       record_id AS node_id, properties, ts
FROM (VALUES ('market', 'mkt-central'), ('market', 'MKT-CENTRAL'), ('account', 'mkt-central')) asked(label, name)
LEFT JOIN (FROM stored WHERE kind = 'node') USING (label, name)
