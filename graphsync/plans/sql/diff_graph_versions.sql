SELECT k.* EXCLUDE (key),
       CASE WHEN o.key IS NULL THEN 'ADDED' WHEN n.key IS NULL THEN 'REMOVED' WHEN o.content != n.content THEN 'CHANGED'
            WHEN [o.record_id, o.src_id, o.dst_id] IS DISTINCT FROM [n.record_id, n.src_id, n.dst_id] THEN 'ID_CHANGED'
       END AS change,
       o.record_id AS old_id, n.record_id AS new_id, o.src_id AS old_src_id, n.src_id AS new_src_id,
       o.dst_id AS old_dst_id, n.dst_id AS new_dst_id, o.content AS old_content, n.content AS new_content,
       o.ts AS old_ts, n.ts AS new_ts
FROM (SELECT DISTINCT key, kind, label, name, dst_label, dst_name, edge_label FROM (FROM stored UNION ALL FROM later)) k
LEFT JOIN stored o ON o.key = k.key LEFT JOIN later n ON n.key = k.key
WHERE change IS NOT NULL
