SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label,
       if(key IS NULL, 'NOT_FOUND', 'SUCCESS') AS status, record_id AS edge_id, src_id, dst_id, properties, ts
FROM (VALUES ('market', 'mkt-north', 'market', 'mkt-central', 'BRANCH_OF'),
             ('market', 'mkt-central', 'market', 'mkt-north', 'BRANCH_OF'),
             ('market', 'mkt-north', 'market', 'mkt-central', 'FOLLOWS')) asked(label, name, dst_label, dst_name, edge_label)
LEFT JOIN stored USING (label, name, dst_label, dst_name, edge_label)
